import os
from datetime import UTC, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricevault.schemas import (
    CATEGORIES,
    ID,
    RATE_RESPONSES,
    TEXT,
    USER_EXTRACTS,
    USERS,
    Table,
)
from pricevault.sources.catalog_csv import (
    read_catalog_csv,
    read_exported_csv,
    drop_malformed_records,
    write_catalog_csv,
)
from pricevault.sources.rate_feed import (
    explode_accepted_quotes,
    parse_responses,
    read_response_files,
)
from pricevault.sources.scratch import materialize, new_scratch_path, get_shared_dir
from pricevault.sources.store import TableStore
from pricevault.sources.tables import read_extracts
from tests.awkward import RUN_TIMES
from tests.support import assert_same_rows, create_df, collect_rows

LINES_TABLE = Table("lines", {"line_no": ID, "left_text": TEXT, "right_text": TEXT})
FIELDS = st.none() | st.text(
    st.sampled_from(' ,"\\\r\n\t#\0a') | st.characters(codec="utf-8"), max_size=8
)


class TestCatalogCsv:
    @settings(max_examples=6, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.tuples(FIELDS, FIELDS), min_size=40, max_size=80))
    def test_arbitrary_text_round_trips(self, spark, fields):
        csv_dir = new_scratch_path(spark, "csv")
        write_catalog_csv(
            create_df(
                spark, LINES_TABLE, [(n, *pair) for n, pair in enumerate(fields)]
            ),
            csv_dir,
        )
        expected = [
            (n, left or None, right or None) for n, (left, right) in enumerate(fields)
        ]
        assert_same_rows(read_catalog_csv(spark, csv_dir, LINES_TABLE), expected)

    def test_read_fails_on_header_mismatch(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("line_no,right_text,left_text\n1,a,b\n")
        with pytest.raises(Exception, match="header does not conform"):
            read_catalog_csv(spark, tmp_path, LINES_TABLE).collect()

    def test_exported_files_are_read_by_column_name_and_numbered_in_order(
        self, spark, tmp_path
    ):
        header = b"right_text,image link,left_text\r\n"
        (tmp_path / "2.csv").write_bytes(
            header + b"r3,x,a longer file comes first in a scan\r\n"
        )
        (tmp_path / "1.csv").write_bytes(
            header + b'r1,x,"two\nlines"\r\n,x,"say ""hi"""\r\n'
        )
        assert_same_rows(
            drop_malformed_records(read_exported_csv(spark, tmp_path, LINES_TABLE)),
            [
                (1, "two\nlines", "r1", "x"),
                (2, 'say "hi"', None, "x"),
                (3, "a longer file comes first in a scan", "r3", "x"),
            ],
        )

    def test_malformed_records_are_detected_by_field_count(self, spark, tmp_path):
        # Deliberately includes records with too few or too many fields.
        records = ["1,,", "2", '3,"a,""b"",\nc"', "4,a,b,", '5,"x,",b,c,"d,e"']
        (tmp_path / "a.csv").write_text(
            "\n".join(["line_no,left_text,right_text", *records])
        )
        assert_same_rows(
            read_exported_csv(spark, tmp_path, LINES_TABLE).drop("_raw_record"),
            [
                (1, None, None, 0),
                (2, None, None, -2),
                (3, 'a,"b",\nc', None, -1),
                (4, "a", "b", 1),
                (5, "x,", "b", 2),
            ],
        )

    def test_export_missing_required_column_is_rejected(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("left_text\na\n")
        with pytest.raises(ValueError, match="right_text"):
            read_exported_csv(spark, tmp_path, LINES_TABLE)


def answer(rates='{"EUR": 0.5}', base='"USD"', result='"success"'):
    return f'{{"conversion_rates": {rates}, "base_code": {base}, "result": {result}}}'


class TestRateFeed:
    def parsed(self, spark, bodies):
        return parse_responses(
            create_df(
                spark,
                RATE_RESPONSES,
                [(n, RUN_TIMES[0], body) for n, body in enumerate(bodies)],
            )
        )

    def test_any_validation_error_rejects_entire_response(self, spark):
        # Synthetic invalid responses, keyed by expected rejection reason.
        invalid_bodies = {
            "not_json": [
                None,
                "",
                "<html>",
                answer()[:-1],
                answer() + "x",
                answer() + "}",
                answer() * 2,
            ]
            + [
                answer() + suffix
                for suffix in (
                    '],"x":[1',
                    '],"whole":true} junk',
                    "] junk",
                    ',{"_seal":""}] junk',
                )
            ]
            + [
                f"[{answer()}]",
                f"{answer()},{answer()}",
                answer().replace('"', "'"),
                answer('{"EUR": NaN}'),
            ],
            "not_success": [answer(result='"Success"'), answer(result="null"), "{}"],
            "no_base": [answer(base="840"), answer(base="null"), answer(base="[]")],
            "bad_rates": [answer(rates) for rates in ("null", "[]", '""')]
            + [
                answer(f'{{"GBP": 1, "EUR": {rate}, "JPY": 2}}')
                for rate in (
                    "null",
                    '"0.5"',
                    '\n"\\u0031"',
                    '"NaN"',
                    '""',
                    "true",
                    "{}",
                    "[1]",
                    "9999999999.999999995",
                )
            ],
            "long_code": [answer(base='"USDT"'), answer('{"GBP": 1, "EURO": 1}')],
        }
        cases = [
            (body, reason)
            for reason, bodies in invalid_bodies.items()
            for body in bodies
        ]
        parsed_df = self.parsed(spark, [body for body, _ in cases])
        assert {
            (cases[n][0], reason)
            for n, reason in collect_rows(parsed_df, "response_id", "rejection")
        } == set(cases)
        assert explode_accepted_quotes(parsed_df).isEmpty()

    def test_rates_round_half_up_without_floating_point_precision_loss(self, spark):
        rates = '{"A": 1.5e-8, "b": 9999999999.999999994, "": -2, "C ": 0.123456784999999999999999999}'
        body_with_date = answer('{"D": 1}')[:-1] + ', "updated": "2025-04-02"}'
        quotes_df = explode_accepted_quotes(
            self.parsed(spark, [answer(rates), answer("{}"), body_with_date])
        )
        expected = {
            "A": "0.00000002",
            "b": "9999999999.99999999",
            "": "-2",
            "C ": "0.12345678",
            "D": "1",
        }
        assert dict(collect_rows(quotes_df, "target_currency", "rate")) == {
            k: Decimal(v) for k, v in expected.items()
        }

    def test_duplicate_currency_code_keeps_last_rate(self, spark):
        quotes_df = explode_accepted_quotes(
            self.parsed(spark, [answer('{"EUR": 1, "GBP": 2, "EUR": 3}')])
        )
        assert sorted(collect_rows(quotes_df, "target_currency", "rate")) == [
            ("EUR", 3),
            ("GBP", 2),
        ]

    def test_fetched_at_is_file_modification_time_in_utc(self, spark, tmp_path):
        fetched_at = datetime(2025, 7, 1, 12, 0, 5)
        (tmp_path / "answer.json").write_text(answer().replace(",", ",\n"))
        os.utime(
            tmp_path / "answer.json", (0, fetched_at.replace(tzinfo=UTC).timestamp())
        )
        quotes_df = explode_accepted_quotes(
            parse_responses(read_response_files(spark, tmp_path))
        )
        assert collect_rows(quotes_df.drop("response_id")) == [
            (fetched_at, "USD", "EUR", Decimal("0.5"))
        ]


class TestTableStore:
    def test_failed_write_leaves_all_tables_unchanged(self, spark, tmp_path):
        store = TableStore(spark, tmp_path)
        store.replace(
            {
                USERS: create_df(spark, USERS, [("u", "old")]),
                CATEGORIES: create_df(spark, CATEGORIES, [(1, "old")]),
            }
        )
        failing_df = spark.range(1).selectExpr(
            "id AS category_id", "raise_error('disk on fire') AS category_name"
        )
        with pytest.raises(Exception, match="disk on fire"):
            store.replace(
                {USERS: create_df(spark, USERS, [("u", "new")]), CATEGORIES: failing_df}
            )
        assert collect_rows(store.snapshot().read(USERS)) == [("u", "old")]
        assert collect_rows(store.snapshot().read(CATEGORIES)) == [(1, "old")]

    def test_stale_snapshot_is_readable_but_cannot_commit(self, spark, tmp_path):
        store = TableStore(spark, tmp_path)
        old_snapshot = store.replace({USERS: create_df(spark, USERS, [("u", "old")])})
        new_snapshot = store.replace({USERS: create_df(spark, USERS, [("u", "new")])})
        assert collect_rows(old_snapshot.read(USERS)) == [("u", "old")]
        assert new_snapshot.superseded_folders() == [
            store.root / folder for folder in old_snapshot.folders(USERS)
        ]
        with pytest.raises(FileExistsError):
            old_snapshot.commit()

    def test_only_uncommitted_partitions_of_a_write_are_superseded(
        self, spark, tmp_path
    ):
        store = TableStore(spark, tmp_path)
        write_result = store.write(
            USERS,
            create_df(spark, USERS, [("u", "a"), ("v", "b")]),
            split_by="user_name",
        )
        snapshot = store.snapshot().commit(append={USERS: write_result.part("a")})
        assert collect_rows(snapshot.read(USERS)) == [("u", "a")]
        assert snapshot.superseded_folders() == [
            store.root / folder for folder in write_result.part("b")
        ]

    def test_snapshot_resolves_latest_version_across_many_commits(
        self, spark, tmp_path
    ):
        store = TableStore(spark, tmp_path)
        assert [store.snapshot().commit().version for _ in range(18)] == list(
            range(1, 19)
        )

    def test_missing_table_reads_as_empty_with_declared_schema(self, spark, tmp_path):
        users_df = TableStore(spark, tmp_path / "new").snapshot().read(USERS)
        assert users_df.dtypes == list(USERS.columns.items()) and users_df.isEmpty()


class TestScratch:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark):
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in path for path in files
        )

    def test_checkpoint_dir_is_required_on_a_cluster(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("partition_by", [None, "extracted_at"])
def test_run_reads_only_its_own_extract_files(spark, tmp_path, partition_by):
    table_dir = tmp_path / "user_extracts.parquet"

    def write_extract(extracted_at):
        create_df(spark, USER_EXTRACTS, [("u", "Sam", extracted_at)]).write.parquet(
            str(table_dir), "append", partition_by
        )

    write_extract(RUN_TIMES[1])
    other_files = list(table_dir.rglob("*.parquet"))
    write_extract(RUN_TIMES[0])
    first_extract, _ = read_extracts(spark, str(tmp_path), USERS)
    for path in other_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    assert collect_rows(first_extract.tables[USERS]) == [("u", "Sam", RUN_TIMES[0])]
