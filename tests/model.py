"""Row-by-row Python reference model of the warehouse and star schema, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from statistics import fmean

from pricevault import schemas
from pricevault.plans.warehouse.entities import (
    CATEGORY,
    ENTITIES,
    LOCATION,
    PRODUCT,
    RATE,
    Entity,
)
from pricevault.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    MEASURE_COLUMNS,
    Table,
)
from tests.support import OPEN_END_TIME, read_data

DIMENSION_ENTITIES = {
    DIM_CATEGORY: CATEGORY,
    DIM_PRODUCT: PRODUCT,
    DIM_LOCATION: LOCATION,
}


def read_extract_rows(data_dir: str, *tables: Table) -> list[tuple[datetime, dict]]:
    extracts = {
        table: read_data(data_dir, schemas.EXTRACTS_BY_TABLE[table]) for table in tables
    }
    times = sorted({row["extracted_at"] for rows in extracts.values() for row in rows})
    return [
        (
            time,
            {
                table: [r for r in rows if r["extracted_at"] == time]
                for table, rows in extracts.items()
            },
        )
        for time in times
    ]


class ReferenceModel:
    def __init__(self, data_dir: str):
        self.staged = read_data(data_dir, schemas.STAGED_RATES)
        self.run_id = 0
        self.last_key = 10**15
        self.open = {entity: {} for entity in ENTITIES}
        self.open_rates = defaultdict(list)
        self.members = {table: {} for table in (DIM_DATE, *DIMENSION_ENTITIES)}
        self.facts = []
        self.loaded = set()
        self.changes = defaultdict(Counter)

    def inherit(self, data_dir: str) -> None:
        history_rows = read_data(data_dir, schemas.ENTITY_HISTORY)
        histories = {
            entity: [
                row for row in history_rows if row["table_name"] == entity.history.name
            ]
            for entity in ENTITIES
        }
        histories |= {
            entity: read_data(data_dir, entity.history)
            for entity in (CATEGORY, PRODUCT, RATE)
        }
        product_ids = {
            row["products_sk"]: row["product_id"] for row in histories[PRODUCT]
        }
        for entity, rows in histories.items():
            for row in sorted(
                ({**row, "sk": next(iter(row.values()))} for row in rows),
                key=lambda row: row["sk"],
            ):
                self.run_id = max(
                    self.run_id, row["insert_id"] or 0, row["update_id"] or 0
                )
                if (
                    row["end_date"] == OPEN_END_TIME
                    and entity is RATE
                    and row["product_sk"] in product_ids
                ):
                    self.open_rates[
                        row["product_sk"], product_ids[row["product_sk"]]
                    ] = [row]
                elif (
                    row["end_date"] == OPEN_END_TIME
                    and entity is not RATE
                    and row[entity.source.key] is not None
                ):
                    self.open[entity][row[entity.source.key]] = row
        natural_keys = {}
        for row in read_data(data_dir, schemas.STAR_DIMENSIONS):
            for table in (
                table for table in self.members if table.name == row["table_name"]
            ):
                natural_keys[table, row["member_sk"]] = row[table.names[1]]
                self.members[table][row[table.names[1]]] = row
        for fact in read_data(data_dir, schemas.STAR_FACTS):
            self.loaded.add(
                tuple(
                    natural_keys.get((table, fact[table.key]))
                    for table in (DIM_DATE, DIM_PRODUCT, DIM_LOCATION)
                )
            )

    def run(self, load_time: datetime, tables: dict, full_load: bool = False) -> None:
        self.run_id += 1
        for entity in (entity for entity in ENTITIES if entity.source in tables):
            self._merge(
                entity, {row[entity.source.key]: row for row in tables[entity.source]}
            )
        self._merge_rates(load_time, tables[schemas.PRODUCTS], full_load)
        self._grow_star()

    def _count(self, table: Table, key, change_type: str) -> None:
        self.changes[self.run_id, table.name, str(key)][change_type] += 1

    def _opened(self, entity: Entity, key, values: dict) -> dict:
        self._count(entity.history, key, "added")
        self.last_key += 1
        return {**values, "sk": self.last_key}

    def _merge(self, entity: Entity, source: dict) -> None:
        versions = self.open[entity]
        for key in versions.keys() - source.keys():
            self._count(entity.history, key, "closed")
            del versions[key]
        for key, row in source.items():
            parents = {
                f"{parent.noun}_sk": self.open[parent].get(row[parent.source.key])
                for parent in entity.parents
            }
            if None in parents.values():
                continue
            values = {
                name: parents[name]["sk"] if name in parents else row[name]
                for name in entity.tracking.values
            }
            if key in versions and values.items() <= versions[key].items():
                continue
            if key in versions:
                self._count(entity.history, key, "closed")
            versions[key] = self._opened(entity, key, values)

    def _merge_rates(
        self, load_time: datetime, products: list[dict], full_load: bool
    ) -> None:
        rates_by_currency = defaultdict(list)
        for row in self.staged:
            if row["base_currency"] == "USD" and row["fetched_at"] <= load_time:
                rates_by_currency[row["target_currency"].rstrip(" ")].append(
                    (row["fetched_at"], row["rate"])
                )
        rates_by_product = {
            row["product_id"]: rates_by_currency[row["currency"].rstrip(" ")]
            for row in products
            if row["currency"] is not None
        }
        active_keys = {
            (version["sk"], product_id)
            for product_id, version in self.open[PRODUCT].items()
        }
        for product_key in active_keys | set(self.open_rates):
            source_rates = rates_by_product.get(product_key[1])
            versions = self.open_rates[product_key]
            latest = max(
                versions,
                key=lambda v: (v["fetched_at"], v["rate_to_base"], v["sk"]),
                default=None,
            )
            is_unchanged = (
                latest
                and source_rates
                and (latest["fetched_at"], latest["rate_to_base"]) == max(source_rates)
            )
            needs_new_version = (
                source_rates and product_key in active_keys and not is_unchanged
            )
            if latest and (needs_new_version or not source_rates):
                self._count(RATE.history, product_key[1], "closed")
                versions.remove(latest)
            for fetched_at, rate in (
                (source_rates if full_load else [max(source_rates)])
                if needs_new_version
                else ()
            ):
                values = {
                    "fetched_at": fetched_at,
                    "rate_to_base": rate,
                    "start_date": load_time,
                }
                versions.append(self._opened(RATE, product_key[1], values))

    def _grow_star(self) -> None:
        dates = {
            rate["start_date"].date(): {}
            for rates in self.open_rates.values()
            for rate in rates
        }
        for table, source in [
            (DIM_DATE, dates),
            *(
                (table, self.open[entity])
                for table, entity in DIMENSION_ENTITIES.items()
            ),
        ]:
            for key in source.keys() - self.members[table].keys():
                self._count(table, key, "added")
                self.members[table][key] = source[key]
        category_ids, product_ids = (
            {v["sk"]: key for key, v in self.open[entity].items()}
            for entity in (CATEGORY, PRODUCT)
        )
        existing_fact_keys = set(self.loaded)
        for location_id, location in self.open[LOCATION].items():
            product_id = product_ids.get(location["product_sk"])
            product = self.open[PRODUCT].get(product_id)
            if product is None or product["category_sk"] not in category_ids:
                continue
            for rate in self.open_rates[product["sk"], product_id]:
                fact_key = rate["start_date"].date(), product_id, location_id
                if fact_key not in existing_fact_keys:
                    measures = [{**product, **rate}[name] for name in MEASURE_COLUMNS]
                    self.facts.append(
                        (
                            *fact_key,
                            category_ids[product["category_sk"]],
                            *measures,
                            self.run_id,
                        )
                    )
                    self._count(schemas.STAR_FACTS, product_id, "added")
                    self.loaded.add(fact_key)

    def dashboard(self) -> list[tuple]:
        groups = defaultdict(
            list, {(f"avg_{MEASURE_COLUMNS[i]}", None, None): [] for i in (0, 2, 4)}
        )
        locations = [self.members[DIM_LOCATION][fact[2]] for fact in self.facts]
        for (
            day,
            product_id,
            _,
            category_id,
            price,
            _,
            percentage,
            _,
            rate,
            _,
        ), location in zip(self.facts, locations):
            for name, value in (
                ("actual_price", price),
                ("discount_percentage", percentage),
                ("rate_to_base", rate),
            ):
                groups[f"avg_{name}", None, None] += [] if value is None else [value]
            groups[
                "by_category",
                self.members[DIM_CATEGORY][category_id]["category_name"],
                None,
            ].append(price)
            groups[
                "trend", self.members[DIM_PRODUCT][product_id]["product_name"], day
            ].append(price)
            if location["country"] is not None:
                groups["by_country", location["country"], None].append(price)
        countries, cities = (
            sorted({location[name] for location in locations} - {None})
            for name in ("country", "city")
        )
        metrics = [
            *(
                (*group_key, fmean(values) if values else None)
                for group_key, values in groups.items()
            ),
            *(
                ("city_option", city, None, float(position))
                for position, city in enumerate(cities, 1)
            ),
            ("total_rows", None, None, float(len(self.facts))),
            ("country_count", None, None, float(len(countries))),
        ]
        return [(self.run_id, *metric) for metric in metrics]
