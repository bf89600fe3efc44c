"""Generate a small edge-case shop dataset constrained only by its schemas.

All data is synthetic, and the malformed messages and CSV lines are intentional. A third of all
foreign keys reference one hot key, and the IDs mix negative values, dense ranges and very large gaps.
"""

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from random import Random

from forecourt.schemas import (
    DETAILS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    PROFILES,
    SHOP_TABLES,
    USERS,
    ShopTable,
)

INT_MAX = 2**31 - 1

_ROW_COUNTS = {
    INVENTORY: 14,
    PRODUCTS: 30,
    USERS: 40,
    PROFILES: 55,
    ORDERS: 330,
    DETAILS: 450,
}
_PARENT_TABLES = {
    "inventory_id": INVENTORY,
    "product_id": PRODUCTS,
    "user_id": USERS,
    "order_id": ORDERS,
}
_DAYS = [date(2024, 6, 30)] * 4 + [
    date(2024, 6, 29),
    date(2024, 6, 3),
    date(2024, 6, 2),
    date(2024, 7, 1),
]
_DAYS += [
    date(2024, 5, 31),
    date(2024, 5, 1),
    date(2024, 2, 29),
    date(2023, 7, 1),
    date(1969, 12, 31),
    date(1, 1, 2),
]
_COLUMN_VALUES = {
    "quantity": [1, 1, 1, 2, 2, 3, 5, 0, -1, 40, 700, INT_MAX],
    "total": [100, 100, 100, 120, 250, 300, 9000, 0, -100, INT_MAX, -INT_MAX - 1],
    "created_at": _DAYS,
    "model_year": [2008, 2020, 2024, 0],
    "payment": ["card", "card", "financing", "Card", "card ", "", "chèque"],
    "category": [
        "Saloon",
        "Saloon",
        "Roadster",
        "Crossover",
        "Roadster, Fastback",
        "saloon",
        "",
    ],
    "make": [
        "Arvelo",
        "arvelo",
        "Arvelo ",
        "",
        "Ámbrel",
        "Ámbrel",
        "Ｚ",
        "\U0001f697",
        *"BCDEFGHIJ",
    ],
    "model": ["Tessary", "Orlune", "Vantrel", "tessary", "", "long " * 90],
    "email": [
        " Fleet@example.org",
        "fleet@example.org ",
        "É@example.org",
        "é@example.org",
        "",
        " ",
        *"abcdefghijklmnop",
    ],
    "firstname": ["Ada", " Bo", ""],
    "lastname": ["Quill", "Ørn", ""],
    "username": ["ada", "bo"],
    "address": ['1 "Quay",\nFlat 2', "2 Road", "2 road", ""],
    "city": ["Norelwick", "Zutarstad"],
    "country": ["Veldoria", "Veldoria", "Lunmark", ""],
    "postcode": ["00912", "912", ""],
}
_CSV_FIELDS = {
    "order.csv": (ORDERS, ["product_id", "quantity", "created_at"]),
    "order_detail.csv": (DETAILS, ["order_id", "user_id", "total", "payment"]),
    "inventory.csv": (INVENTORY, ["quantity"]),
}
_BAD_CSV_FIELDS = [
    "",
    '""',
    " 1",
    "+1",
    "1.0",
    "1e3",
    "99999999999999999999",
    "2023-02-29",
    "2024-6-3",
    'a"b',
    '"open',
    '"a"b',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseShopGenerator(seed)
    tables = {
        table.name: [tuple(row.values()) for row in rows.values()]
        for table, rows in generator.rows.items()
    }
    topics = {
        "order_topic": generator.topic(ORDERS),
        "detail_topic": generator.topic(DETAILS),
    }
    return (
        tables
        | topics
        | {"change_log": generator.change_log(), "csv_lines": generator.uploads()}
    )


class _EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.ids = {table: self._new_ids(size) for table, size in _ROW_COUNTS.items()}
        self.rows = {
            table: {row_id: self._row(table, row_id) for row_id in ids}
            for table, ids in self.ids.items()
        }

    def topic(self, table: ShopTable) -> list[tuple]:
        offsets = self.random.sample(range(-5, 2000), 330) + [2**40]
        return [
            (offset, None, self._value(table), self._instant()) for offset in offsets
        ]

    def change_log(self) -> list[tuple]:
        changes, last_images = [], {}
        for log_pos in sorted(self.random.sample(range(-5, 5000), 700)):
            table = self.random.choice([*SHOP_TABLES, ORDERS, DETAILS, INVENTORY])
            row_id = self._reference(table)
            op = self.random.choice("ccuuudr")
            snapshot_row = self.rows[table].get(row_id) if self._chance(0.3) else None
            after = self._json(snapshot_row or self._row(table, row_id))
            before = last_images.get((table, row_id), after)
            last_images[table, row_id] = after
            row = (
                log_pos,
                self.random.choice(["myCompany"] * 12 + ["staging", "mycompany"]),
                self.random.choice([table.source_name] * 20 + ["Heartbeat", "orders"]),
                op,
                self._instant().replace(microsecond=0),
                before if op in "ud" else None,
                None if op == "d" else after,
            )
            changes += [row] * self.random.choice([0, 1, 1, 1, 1, 1, 2, 3])
        self.random.shuffle(changes)
        return changes

    def uploads(self) -> list[tuple]:
        lines = []
        for load_id in [-1, *range(1, 13), 2**40]:
            min_lines = self.random.choice([2, 3, 4, 60])
            is_clean = self._chance(0.5)
            for file_name, (table, column_names) in _CSV_FIELDS.items():
                lines.append(
                    (
                        load_id,
                        file_name,
                        1,
                        self.random.choice([",".join(column_names), "7"]),
                    )
                )
                for line_no in range(2, min_lines + self.random.choice([1, 1, 2])):
                    lines.append(
                        (
                            load_id,
                            file_name,
                            line_no,
                            self._csv_line(table, column_names, is_clean),
                        )
                    )
        self.random.shuffle(lines)
        return lines

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _new_ids(self, size: int) -> list[int]:
        dense_ids = list(range(1, size // 2))
        return [
            *dense_ids,
            0,
            -70,
            2**53 + 1,
            *self.random.sample(range(size // 2, 2 * size), size // 2),
        ]

    def _reference(self, table: ShopTable) -> int:
        ids = self.ids[table]
        if self._chance(0.08):
            return self.random.choice([-3, 10**6, max(ids) + 1, max(ids) + 2])
        return ids[0] if self._chance(1 / 3) else self.random.choice(ids)

    def _row(self, table: ShopTable, row_id: int) -> dict:
        row = {"id": row_id}
        for name in table.schema.names[1:]:
            value = (
                self._reference(_PARENT_TABLES[name])
                if name in _PARENT_TABLES
                else self.random.choice(_COLUMN_VALUES[name])
            )
            is_hot_key = row_id == self.ids[table][0]
            row[name] = (
                None
                if name not in table.required and not is_hot_key and self._chance(0.1)
                else value
            )
        return row

    def _instant(self) -> datetime:
        """Return a half-hour timestamp near one of two midnights, sometimes jittered, to test exact boundaries."""
        midnight = self.random.choice(
            [datetime(2024, 6, 1, tzinfo=UTC), datetime(2024, 6, 30, tzinfo=UTC)]
        )
        jitter = self.random.choice([0, 0, 0, 1, -1, 4_999_999, 5_000_000, 15_000_000])
        return midnight + timedelta(
            minutes=30 * self.random.randint(-4, 8), microseconds=jitter
        )

    def _value(self, table: ShopTable) -> bytes | None:
        text = self._json(self._row(table, self._reference(table)))
        if text is None:
            return None
        return b'{"id":1,"note":"\xff"}' if self._chance(0.01) else text.encode()

    def _json(self, row: dict) -> str | None:
        fields = {
            name: (value - date(1970, 1, 1)).days if isinstance(value, date) else value
            for name, value in row.items()
        }
        text = json.dumps(fields, separators=(",", ":"))
        if not self._chance(0.2):
            return text
        name = self.random.choice(list(fields))
        type_mismatches = [
            json.dumps(fields | {name: value})
            for value in ("7", 1.5, True, 2**31, 2**63, [1], None)
        ]
        missing_field_json = json.dumps(
            {key: value for key, value in fields.items() if key != name}
        )
        extra_field_json = json.dumps(
            {"nested": {"id": 5}} | fields, indent=1, ensure_ascii=False
        )
        invalid_payloads = [
            None,
            "",
            " ",
            "null",
            "7",
            f"[{text}]",
            text[:-9],
            text + "x",
            text + text,
            text.replace('"', "'"),
        ]
        return self.random.choice(
            [
                *type_mismatches,
                missing_field_json,
                extra_field_json,
                text.replace(name, name.upper()),
                "{}",
                *invalid_payloads,
            ]
        )

    def _csv_line(
        self, table: ShopTable, column_names: Sequence[str], is_clean: bool
    ) -> str:
        row = self._row(table, self.ids[table][0]) | {
            "payment": self.random.choice(["card", " a, b", 'say "hi"'])
        }
        fields = [str(row[name]) for name in column_names]
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if " " in text or self._chance(0.2)
                else text
            )
            for text in fields
        ]
        if not is_clean and self._chance(0.3):
            fields[self.random.randrange(len(fields))] = self.random.choice(
                _BAD_CSV_FIELDS
            )
        if not is_clean and self._chance(0.1):
            fields = self.random.choice(
                [fields[:-1], [*fields, "extra"], [*fields, '"open']]
            )
        return ",".join(fields) + self.random.choice(["", "\r"])
