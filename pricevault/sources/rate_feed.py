"""Parse exchange-rate API responses with an explicit schema, accepting or rejecting each as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.schemas import RATE
from pricevault.sources.files import UNLIMITED_FILE_AGE

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RESPONSE_SCHEMA = (
    f"result: string, base_code: variant, conversion_rates: map<string, {RATE}>"
)
# Parsing rates as decimals is exact but accepts quoted numbers. Parsing them as doubles rejects those.
# The second parse is needed only if a string value starts with a non-letter.
_NUMERIC_RATES_SCHEMA = "conversion_rates: map<string, double>"
_MAYBE_QUOTED_NUMBER_PATTERN = r':\s*"[^A-Za-z]'

_REJECTION_REASON = """
    CASE WHEN answer IS NULL THEN 'not_json'
         WHEN NOT answer.result <=> 'success' THEN 'not_success'
         WHEN NOT schema_of_variant(answer.base_code) <=> 'STRING' THEN 'no_base'
         WHEN answer.conversion_rates IS NULL OR has_text
              OR exists(map_values(answer.conversion_rates), rate -> rate IS NULL) THEN 'bad_rates'
         WHEN length(string(answer.base_code)) > 3
              OR exists(map_keys(answer.conversion_rates), code -> length(code) > 3) THEN 'long_code'
    END"""


def _parse_strict_json_object(json_col: str, fields_ddl: str) -> Column:
    """Parse a column containing exactly one JSON object, returning null for any other input.

    ``from_json`` ignores trailing content, so the input is wrapped in an array and followed by a
    sentinel that is reached only if there is no trailing content. The sentinel is a hash of the
    input, so the input can't forge it.
    """
    sentinel = F.md5(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(values),
        lambda parsed: F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == sentinel),
            F.get(parsed, 0),
        ),
    )[0]


def _deduplicate_currency_codes(rates_col: str) -> str:
    """Build SQL that keeps the last rate per currency, since ``from_json`` preserves duplicate JSON keys."""
    has_later_duplicate = f"array_contains(slice(map_keys({rates_col}), n + 2, size({rates_col})), entry.key)"
    deduplicated_sql = f"map_from_entries(filter(map_entries({rates_col}), (entry, n) -> NOT {has_later_duplicate}))"
    return f"IF(size(array_distinct(map_keys({rates_col}))) < size({rates_col}), {deduplicated_sql}, {rates_col})"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per response with its ``base_currency`` and ``rates``, or the ``rejection`` reason.

    A response is accepted if it is a JSON object with result "success", a string base_code and a
    conversion_rates object, no currency code exceeds three characters, and every rate is a number
    that fits the staging table's decimal type.
    """
    has_non_numeric_rates = _parse_strict_json_object(
        "response_json", _NUMERIC_RATES_SCHEMA
    )["conversion_rates"].isNull()
    parsed_df = responses_df.select(
        "response_id",
        "fetched_at",
        _parse_strict_json_object("response_json", _RESPONSE_SCHEMA).alias("answer"),
        F.when(
            F.col("response_json").rlike(_MAYBE_QUOTED_NUMBER_PATTERN),
            has_non_numeric_rates,
        ).alias("has_text"),
    )
    # The inline() generator blocks predicate pushdown, which would make later filters parse the JSON again.
    result_sql = f"""named_struct(
        'rejection', {_REJECTION_REASON},
        'base_currency', string(answer.base_code),
        'rates', {_deduplicate_currency_codes("answer.conversion_rates")})"""
    return parsed_df.selectExpr(
        "response_id", "fetched_at", f"inline(array({result_sql}))"
    )


def explode_accepted_quotes(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per rate."""
    return parsed_df.filter("rejection IS NULL").selectExpr(
        "response_id",
        "fetched_at",
        "base_currency",
        "explode(rates) AS (target_currency, rate)",
    )


def read_response_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read one response per file, using the file's modification time in UTC as ``fetched_at``."""
    mtime_micros = "unix_micros(_metadata.file_modification_time)"
    reader = (
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if streaming
        else spark.read
    )
    return reader.text(str(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        f"TIMESTAMP_NTZ '1970-01-01' + {mtime_micros} * INTERVAL '0.000001' SECOND AS fetched_at",
        "value AS response_json",
    )
