"""Generate input tables dense with edge cases: ties, nulls, duplicates, almost-valid values and malformed text.

All values, including the corrupted text and bytes, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

# The first timestamp falls in the daylight saving time gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 1, 59, 59),
    datetime(2025, 3, 9, 23, 59, 59),
    datetime(2025, 4, 1),
    datetime(2025, 4, 14, 6),
]
SOURCES = ["shop", "Shop", "007", "", "a/b=é %", "till"]

INVALID_IDS = [None, "", " 1", "1\n", "-1", "1.0", "１", "ORD-2", "ORD-ORD-2", "1" * 19]
INVALID_AMOUNTS = [
    None,
    "",
    "1,5",
    "1.",
    ".5",
    "1.505",
    "1e1",
    "+1",
    "1 ",
    "1\n",
    "NaN",
    "1" * 13,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 00:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "2025-03-09",
]
INVALID_TIMESTAMPS += [
    "2025-03-09T02:30:00",
    "2025-03-09 02:30:00.5",
    "2025-03-09 02:30:00\n",
    "0000-01-01 00:00:00",
]
STATUSES = [None, "", "  ", "new", " New ", "NEW", "PAID", "annulé", "\tnew"]
CUSTOMERS = [None, "", " ", "\t", "None", "C1", "C|2"]
NOTES = [
    None,
    None,
    "",
    " \r\n",
    ' say "hi",\r\n\tthen  go ',
    "back\\slash\\",
    "ゾ\u2028😀\xa0",
    "€ 1.50]",
]
INVALID_JSON_OBJECTS = [
    "null",
    "7",
    '"text"',
    " ",
    "[{}]",
    "{} {}",
    "{},{}",
    "{}]",
    "{'a':1}",
    '{"a":',
    "{1:2}",
]
INVALID_JSON_OBJECTS += [
    '{"a":01}',
    '{"a":1.}',
    '{"a":"\\x"}',
    '{"a":"\t"}',
    '{}],"items":[{},{}',
    "-- page --",
]

ERROR_HIERARCHY = {
    "PipelineError": None,
    "TransientError": "LoopBack",
    "LoopBack": "LoadError",
    "LoadError": "TransientError",
    "PermanentError": "PipelineError",
    "ValidationError": "PermanentError",
    "FieldError": "ValidationError",
    "Orphan": "Unlisted",
    "Itself": "Itself",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only key and not-null constraints are guaranteed to hold."""
    generator = _TestDataGenerator(seed)
    return {
        "order_feed": generator.with_copies(
            generator.feed_record(record_id) for record_id in range(400)
        ),
        "order_store": [
            generator.stored_order(order_id) for order_id in range(0, 60, 2)
        ],
        "load_batches": [generator.staged_row(stage_id) for stage_id in range(150)],
        "order_lines": generator.with_copies(
            generator.order_line(line_id) for line_id in range(90)
        ),
        "landed_files": [generator.landed_file(file_id) for file_id in range(150)],
        "loose_records": [generator.loose_record(loose_id) for loose_id in range(400)],
        "dead_letters": generator.with_copies(
            generator.dead_letter(dlq_id) for dlq_id in range(500)
        ),
        "run_logs": generator.with_copies(
            generator.log_line(log_id) for log_id in range(400)
        ),
        "error_types": [
            {"error_type": name, "parent_type": parent}
            for name, parent in ERROR_HIERARCHY.items()
        ],
        **_build_config_tables(),
    }


def _build_config_tables() -> dict[str, list[dict]]:
    sources = [
        (name, "orders", ["order_id"])
        for name in ("shop", "007", "", "a/b=é %", "idle")
    ]
    sources += [
        ("Shop", "Orders", ["order_id"]),
        *((fmt, fmt, []) for fmt in ("csv", "jsonl", "fixed")),
    ]
    sources += [("pairs", "mapping", ["a", None, "b"]), ("Pairs", "mapping", ["a"])]
    sources += [("keyless", "mapping", [None]), ("other", "csv", ["b", "a"])]
    specs = [("a", "string", False), ("A", "integer", False), ("x.y", "decimal", False)]
    specs += [("loose_id", "boolean", False), ("", "mystery", False)]
    specs = [("pairs", *spec) for spec in specs] + [("unseen", "a", "string", True)]
    specs += [
        ("other", "a", "date", True),
        ("other", "b", "timestamp", True),
        ("other", "z", "string", False),
    ]
    checkpoints = {
        "shop": "99",
        "Shop": "0",
        "007": "1000",
        "": " 5",
        "till": None,
        "other": "2025-02-30 00:00:00",
    }
    checkpoints |= {
        "pairs": "2025-03-09 02:59:59",
        "Pairs": "2030-01-01 00:00:00",
        "csv": "2025-03-09 02:30:00",
    }
    return {
        "feed_sources": [
            dict(zip(("source_name", "extractor", "key_fields"), row))
            for row in sources
        ],
        "field_specs": [
            dict(zip(("source_name", "field_name", "field_type", "is_required"), row))
            for row in specs
        ],
        "saved_checkpoints": [
            {
                "source_name": name,
                "saved_value": value,
                "updated_at": EDGE_CASE_TIMESTAMPS[0],
            }
            for name, value in checkpoints.items()
        ],
    }


class _TestDataGenerator(Random):
    def mostly(self, default: object, edge_cases: list, share: float = 0.9) -> object:
        return default if self.random() < share else self.choice(edge_cases)

    def with_copies(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self.choices(rows, k=20) + rows[:1] * 30
        self.shuffle(rows)
        return rows

    def moment(self, fractions: bool = True) -> datetime:
        seconds = self.choice(
            [0, 0, 1, 30, 60, 90.000001 if fractions else 91, 0.12 if fractions else 2]
        )
        return self.choice(EDGE_CASE_TIMESTAMPS) + timedelta(seconds=seconds)

    def order_id(self) -> int:
        return self.mostly(self.randrange(50), [2, 2, 2, 10**18 - 1], share=0.6)

    def money(self) -> Decimal:
        return Decimal(
            self.mostly(
                self.choice(["0.00", "1.50", "3.00"]), ["-1.50", "999999999999.99"]
            )
        )

    def raw_order(self) -> dict:
        reconciled = [
            ("1.5", ["1.50"]),
            ("3", ["1.5", "01.5"]),
            ("-1.50", ["-3", "1.5"]),
            ("-0", ["0.00"]),
        ]
        reconciled += [("12345678.90", ["12345678.90"]), ("1.50", ["1.5"])]
        total, amounts = self.mostly(
            self.choice(reconciled), [("3", ["1.5"]), ("0", []), ("1,5", ["1,50"])], 0.8
        )
        items = [
            {
                "sku": self.choice(STATUSES),
                "quantity": "x",
                "amount": self.mostly(amount, INVALID_AMOUNTS, 0.95),
            }
            for amount in amounts
        ]
        return {
            "order_id": self.mostly(
                str(self.order_id()).zfill(self.choice([1, 3])), INVALID_IDS
            ),
            "customer_ref": self.choice(CUSTOMERS),
            "status": self.choice(STATUSES),
            "total": self.mostly(total, INVALID_AMOUNTS),
            "last_seen": self.mostly(
                str(self.moment(fractions=False)), INVALID_TIMESTAMPS
            ),
            "line_items": self.mostly(items, [None, [*items, None]]),
            "note": self.choice(NOTES),
        }

    def json_order(self) -> str:
        fields = {
            name: value
            for name, value in self.raw_order().items()
            if self.random() < 0.98
        }
        text = json.dumps(
            {**fields, "extra": {"n": [1e3, None]}}, ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.3:
            for number in ("2", "3", "1.5", "-3"):
                text = text.replace(f'"{number}"', number)
        return self.mostly(
            text,
            [*INVALID_JSON_OBJECTS, "{}", f" {text}\t", text[:-1], f"{text}x"],
            share=0.8,
        )

    def feed_record(self, record_id: int) -> dict:
        source = self.mostly("shop", SOURCES, share=0.3)
        return {
            "record_id": record_id,
            "source_name": source,
            "extracted_at": self.moment(),
            **self.raw_order(),
        }

    def stored_order(self, order_id: int) -> dict:
        values = {
            "customer_ref": self.choice(CUSTOMERS),
            "status": self.choice(STATUSES),
        }
        return {
            "order_id": order_id,
            **values,
            "total": self.money(),
            "last_seen": self.moment(),
        }

    def staged_row(self, stage_id: int) -> dict:
        weights = [
            None,
            0.0,
            -0.0,
            1000.0,
            1000.5,
            2.5e-5,
            1e-4,
            1e7,
            1e16,
            2e23,
            5e-324,
            0.1 + 0.2,
        ]
        return {
            "stage_id": stage_id,
            "batch_id": self.randrange(-3, 20),
            **self.stored_order(self.order_id()),
            "ship_date": self.choice([None, date(2025, 3, 9), date(999, 1, 2)]),
            "gift": self.choice([None, True, False]),
            "weight_kg": self.choice(
                [*weights, float("nan"), float("inf"), float("-inf")]
            ),
        }

    def order_line(self, line_id: int) -> dict:
        return {
            "line_id": line_id,
            "order_id": self.mostly(self.order_id(), [None]),
            "line_no": self.mostly(self.randrange(-1, 1), [None]),
            "sku": self.choice(STATUSES),
            "quantity": self.choice([None, 1]),
            "amount": self.mostly(self.money(), [None]),
            "extracted_at": self.moment(),
        }

    def csv_lines(self) -> list[str]:
        def format_field(value: str | None) -> str:
            needs_quotes = (
                any(char in (value or "") for char in ',"\r\n') or self.random() < 0.1
            )
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        header = [
            "order_id",
            "total",
            "last_seen",
            *self.sample(["customer_ref", "status", "note"] * 2, 3),
        ]
        header = self.mostly(
            self.sample(header, len(header)), [["order_id"], ["Order_id", "", "total"]]
        )
        orders = [self.raw_order() for _ in range(self.randrange(6))]
        lines = [
            ",".join(format_field(order.get(name)) for name in header)
            for order in orders
        ]
        edge_cases = [
            "",
            " ",
            '""',
            "1,2",
            ",".join(header),
            "," * len(header),
            "a\rb",
            'a"b',
            '"a"b',
            '"cut',
            ' "a"',
        ]
        return [
            *self.mostly([], [[""]]),
            ",".join(map(format_field, header)),
            *[self.mostly(x, edge_cases) for x in lines],
        ]

    def fixed_line(self) -> str:
        order = self.raw_order()
        widths = {"order_id": 18, "status": 12, "total": 15, "last_seen": 19}
        line = "".join(
            (order[name] or "").rjust(width) for name, width in widths.items()
        )
        return self.mostly(
            line, ["", " " * 64, line[1:], f"{line} ", f"😀{line[1:]}"], share=0.7
        )

    def landed_file(self, file_id: int) -> dict:
        file_format = self.choice(["csv", "csv", "jsonl", "jsonl", "fixed"])
        generate_line = self.json_order if file_format == "jsonl" else self.fixed_line
        lines = (
            self.csv_lines()
            if file_format == "csv"
            else [self.mostly(generate_line(), [""]) for _ in range(4)]
        )
        text = self.choice(["\n", "\r\n"]).join(lines) + self.choice(
            ["", "\n", "\r\n", "\r"]
        )
        bom_text = "\ufeff" + text
        edge_cases = [
            bom_text.encode(codec)
            for codec in ("utf-8", "utf-16-le", "utf-16-be", "utf-16", "utf-8-sig")
        ]
        edge_cases += [
            None,
            b"",
            b"\xff\xfe",
            b"\xfe\xff\x00",
            b"\xff\xfe\x00\xd8a\x00",
            b"\xef\xbb\xbf",
        ]
        edge_cases += [
            text.encode("cp1252", "replace"),
            text.encode() + b"\n\x81",
            text.encode() + b"\n\xff\xfe",
        ]
        return {
            "file_id": file_id,
            "source_name": self.mostly(file_format, ["fixed", "unlisted"]),
            "file_path": f"inbox/{self.randrange(25)}",
            "file_format": file_format,
            "modified_at": self.moment(),
            "file_bytes": self.mostly(text.encode(), edge_cases, share=0.4),
        }

    def loose_record(self, loose_id: int) -> dict:
        values = [
            None,
            "None",
            "",
            "1",
            "1|",
            "|1",
            "|",
            "-1.5",
            "TRUE",
            "falſe",
            "2025-02-30",
            "2024-02-29",
        ]
        values += ["2025-03-09 02:30:00", "😀"]
        names = [
            "a",
            "b",
            *self.choices(["a", "A", "x.y", "loose_id", "", None], k=self.randrange(3)),
        ]
        entries = [
            {
                "field_name": name,
                "field_value": self.mostly(self.choice(values[:7]), values, share=0.5),
            }
            for name in names
        ]
        return {
            "loose_id": loose_id,
            "source_name": self.mostly(
                "pairs", ["Pairs", "other", "keyless", "unlisted"], share=0.5
            ),
            "changed_at": self.mostly(self.moment(), [None]),
            "entries": self.mostly(
                entries, [None, [], entries[1:], [None, *entries]], share=0.8
            ),
        }

    def dead_letter(self, dlq_id: int) -> dict:
        messages = [
            None,
            "",
            "timeout",
            "row 12 of 'a 3' isn't 4\r\n'more",
            "'x''y' ３ 007",
        ]
        return {
            "dlq_id": dlq_id,
            "source_name": self.mostly("shop", SOURCES, share=0.3),
            "run_id": self.choice([None, "a", "b"]),
            "stage": self.choice([None, "load"]),
            "error_type": self.choice([*ERROR_HIERARCHY, "LoadError", "loaderror"]),
            "error_message": self.choice(messages),
            "payload": self.mostly(self.json_order(), [None]),
            "corrected_payload": self.mostly(None, [self.json_order()], share=0.7),
            "attempts": self.choice([0, 1, 1, 2, 2, 3, 9]),
            "failed_at": self.moment(),
            "resolved_at": self.mostly(None, [self.moment()], share=0.8),
        }

    def log_line(self, log_id: int) -> dict:
        events = [
            "batch_loaded",
            "records_rejected",
            "checkpoint_saved",
            "checkpoint_saved",
        ]
        counts = [
            0,
            7,
            -3,
            999_999_999,
            1_000_000_000,
            10**30,
            2.0,
            2.5,
            "5",
            True,
            None,
            [1],
        ]
        fields = {
            "run_id": self.mostly(f"run-{self.randrange(20)}", [None, 7, ""]),
            "event": self.mostly(
                self.choice(events), ["run_finished", "run_crashed", True]
            ),
            "timestamp": self.mostly(
                f"{self.moment().isoformat()}Z",
                [*INVALID_TIMESTAMPS, "2025-03-09T02:30:00.5Z"],
            ),
            "source": self.mostly(self.choice(SOURCES[:3]), [None, 7]),
            "extractor": self.choice(["orders", None]),
            "checkpoint": self.mostly(str(self.randrange(200)), [*INVALID_IDS, 3]),
            "written": self.choice(counts),
            "rejected": self.choice(counts),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.97}
        )
        return {
            "log_id": log_id,
            "log_text": self.mostly(
                text, [None, "", f"{text}}}", *INVALID_JSON_OBJECTS]
            ),
        }
