"""Small input tables of edge cases. All values, including the corrupt ones, are synthetic.

Values are sampled from short lists so that ties, duplicates and exact boundary values are frequent. The data is also
skewed: a third of the rows share one id, one customer and one partition.
"""

import json
import math
import random
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from cupel.functions.clock import DAY, FIRST_MILLIS, HOUR, LAST_MILLIS, MINUTE, SECOND
from cupel.schemas.tables import INPUT_TABLES
from tests.plain_avro import (
    TRANSACTION_SCHEMA,
    encode_framed,
    make_record_schema,
    encode_varint,
)
from tests.rows import START, arrow_table

SCHEMAS = {
    1: ("transactions-value", TRANSACTION_SCHEMA),
    2: ("heartbeats-value", make_record_schema(node="string", beat_at="long")),
    3: (
        "transactions-value",
        make_record_schema(
            transaction_id="string",
            customer_id="long",
            amount="double",
            currency="string",
            timestamp="long",
            status=["null", "string"],
        ),
    ),
    4: (
        "transactions-value",
        make_record_schema(
            timestamp="int",
            transaction_id="string",
            amount=["float", "null"],
            currency="int",
        ),
    ),
    5: ("refunds-value", TRANSACTION_SCHEMA),
    4_000_000_000: (
        "transactions-value",
        make_record_schema(
            transaction_id="string",
            customer_id="int",
            amount="double",
            source_system="string",
            timestamp="long",
        ),
    ),
}

_IDS = [
    "",
    " a",
    "a",
    "A",
    "ödeme-取引",
    "￿",
    "😀",
    "x" * 300,
    "01234567-89ab-cdef-0123-456789abcdef",
]
_IDS += [_IDS[-1] + "\n", *(f"t{i}" for i in range(150))]
_CUSTOMERS = [0, -1, 2**31 - 1, -(2**31), *range(1, 14)]
_CURRENCIES = [
    "USD",
    "USD",
    "USD",
    "EUR",
    "EUR",
    "TRY",
    "usd",
    " EUR",
    "TRY ",
    "\tUSD",
    "",
    "ＵＳＤ",
    "uſd",
    "GBP",
]
_AMOUNTS = [10.0, 10.0, 10.0, 10.0, 12.5, 9.25, 11.0, 0.0, -0.0, -3.5, 0.125, 1e7, -1e6]
_RATES = [1.25, 0.5, 2.0, None, 0.0, -1.0, math.nan, math.inf]
_JITTERS = [0, 0, 0, 0, 1, -1, 999, 1000, -1000]
_EDGE_CASE_MILLIS = [
    0,
    -1,
    1_765_152_000,
    999_999_999,
    946_684_799_999,
    946_684_800_000,
    4_102_444_799_999,
]
_EXTREME_MILLIS = [
    LAST_MILLIS,
    LAST_MILLIS + 1,
    FIRST_MILLIS,
    FIRST_MILLIS - 1,
    2**63 - 1,
    -(2**63),
]
_ERRORS = ["timed out after 30 s", "timed out after 5 s: broker 2\nis gone", ""]
_EDGE_CASE_USERS = [
    "user-2147483647",
    "user-2147483648",
    "user-1\n",
    "user-٣",
    "user-",
    7,
]
_EXTRA_FIELDS = ["status", "Amount", "a.b", "é", "customer_id"]


def write_table(output_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write an input table from tuples, with timestamps given as epoch microseconds."""
    pq.write_table(
        arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
    )


def write_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables."""
    generator = _DataGenerator(seed)
    messages = generator.messages()
    inbox = generator.inbox()
    tables = {
        "topic_messages": messages,
        "silver_history": generator.history(),
        "producer_inbox": inbox,
        "cached_ids": [(txn_id, generator.instant()) for txn_id in ["hot", *_IDS[:40]]]
        + [("unseen", START + 9 * DAY)],
        "delivery_reports": generator.reports(inbox, messages),
        "checkpoint_ranges": generator.ranges(messages),
        "erasure_requests": [
            (i, customer, START) for i, customer in enumerate([-1, 3, 3, None, 2**40])
        ],
        "exchange_rates": [
            (i, _CURRENCIES[i % 7], date(2025, 12, 1 + i * 5 % 11), _RATES[i % 8])
            for i in range(120)
        ],
        "source_lines": [
            (i, generator.instant(), generator.line()) for i in range(400)
        ],
        "schema_versions": registry_rows(),
        "review_labels": [],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, generator.sample(rows, len(rows)))


def registry_rows() -> list[tuple]:
    entries = [
        (key, subject, json.dumps(schema)) for key, (subject, schema) in SCHEMAS.items()
    ]
    entries += [
        (6, "transactions-value", "{not a schema"),
        (7, "transactions-value", json.dumps(TRANSACTION_SCHEMA)),
    ]
    return [
        (key, subject, version, text, START)
        for version, (key, subject, text) in enumerate(entries, start=1)
    ]


class _DataGenerator(random.Random):
    def often(
        self, default: object, alternatives: list, probability: float = 1 / 3
    ) -> object:
        return default if self.random() < probability else self.choice(alternatives)

    def with_nulls(self, values: Iterable) -> tuple:
        return tuple(None if self.random() < 0.04 else value for value in values)

    def instant(self) -> int:
        minutes = self.choice([0, 1, 2, 5, 30, 59])
        return (
            START
            + self.choice([15, 16, 17, 18, 23, 24, 26]) * HOUR
            + minutes * MINUTE
            + self.choice(_JITTERS)
        )

    def record(self, base_ts: int) -> tuple:
        customer = self.often(7, _CUSTOMERS)
        amount = self.choice(
            [math.nan, math.inf, -math.inf, 1.0] if customer == 13 else _AMOUNTS
        )
        delta = self.choice(
            [0, -5 * MINUTE, 5 * MINUTE, -HOUR, -DAY, -2 * SECOND]
        ) + self.choice(_JITTERS)
        millis = self.often((base_ts + delta) // 1000, _EDGE_CASE_MILLIS, 0.9)
        return (
            self.often("hot", _IDS),
            customer,
            amount,
            "GBP" if customer == 13 else self.choice(_CURRENCIES),
            millis,
        )

    def value(self, base_ts: int) -> bytes | None:
        record = txn_id, customer, amount, currency, millis = self.record(base_ts)
        valid_payload = encode_framed(record)
        variants = [
            None,
            b"",
            valid_payload[: self.randrange(len(valid_payload))],
            valid_payload[:5],
            valid_payload + b"\xff\xff",
            b"\xfe" + valid_payload[1:],
            b'{"plain": "json"}',
            valid_payload[:5] + encode_varint(-3) + valid_payload[6:],
            encode_framed((b"\xed\xa0\x80", *record[1:])),
            encode_framed((*record[:4], self.choice(_EXTREME_MILLIS))),
            encode_framed((*record[:4], 2**63)),
            encode_framed(record, schema_id=self.choice([5, 6, 99])),
            encode_framed(("node", millis), SCHEMAS[2][1], 2),
            encode_framed(
                (
                    txn_id,
                    self.choice([customer, 2**40]),
                    amount,
                    currency,
                    millis,
                    "completed",
                ),
                SCHEMAS[3][1],
                3,
            ),
            encode_framed(record, schema_id=3)
            + self.choice([b"", encode_varint(0), encode_varint(2), encode_varint(-1)]),
            encode_framed((5, txn_id, self.choice([None, 1.5]), 978), SCHEMAS[4][1], 4),
            encode_framed(
                (txn_id, customer, amount, "web_pos", millis),
                SCHEMAS[4_000_000_000][1],
                4_000_000_000,
            ),
        ]
        return self.often(valid_payload, variants, 0.65)

    def messages(self) -> list[tuple]:
        rows = []
        partitions = [
            ("transactions", 0, 2**14 - 90),
            ("transactions", 1, 2**34 - 50),
            ("refunds", 0, -40),
        ]
        for topic, partition, offset in [*partitions, ("transactions", 2, 2**54 - 30)]:
            for _ in range(250 if len(rows) == 0 else 150):
                offset += self.often(
                    1,
                    [2, 7, 2**14, 2**35] if offset % 2**14 in range(30, 99) else [2],
                    0.93,
                )
                ts = self.instant()
                row = (
                    self.often(None, [b"", b"key"], 0.9),
                    self.value(ts),
                    topic,
                    partition,
                    offset,
                    ts,
                    0,
                )
                rows += [row] * self.often(1, [2, 3], 0.9)
        return rows + [rows[3]] * 60

    def history(self) -> list[tuple]:
        rows = [(None,) * 6] * 5
        for i in range(700):
            txn_id, *rest, millis = self.record(
                self.instant() - self.choice([0, 0, 1, 2, 7, 8, 14, 40, 75]) * DAY
            )
            txn_id = self.often(f"h{i}", [txn_id], 0.4)
            rows += [
                self.with_nulls((txn_id, *rest, millis, millis * 1000))
            ] * self.often(1, [2], 0.9)
        # Build a chain of transaction ids in which each consecutive pair shares a different duplicate charge.
        chain_ids = self.sample([f"chain{i}" for i in range(12)], 12)
        for i in range(11):
            rows += [
                (txn_id, 50, 100.0 + i, "EUR", START // 1000, START)
                for txn_id in chain_ids[i : i + 2]
            ]
        return rows

    def inbox(self) -> list[tuple]:
        rows = []
        for row_id in self.sample(range(-5, 995), 700):
            ts = self.instant()
            txn_id, customer, *rest = self.record(ts)
            txn_id = self.often(txn_id, [f"unsent{i}" for i in range(20)], 0.9)
            record = (
                txn_id,
                self.often(customer, [2**31, -(2**31) - 1], 0.95),
                *rest,
                self.choice(["app", "App", ""]),
            )
            rows.append((row_id, ts, *self.with_nulls(record)))
        return rows

    def reports(self, inbox: list[tuple], messages: list[tuple]) -> list[tuple]:
        rows = [("never offered", START, "transactions", None, None, "timed out")]
        for _, ts, txn_id, *_ in self.sample(inbox, 400):
            topic, *position = self.often(messages[3], messages)[2:5]
            delay = self.choice([0, 1500, 300 * SECOND, 300 * SECOND + 1, -1])
            error = self.often(None, _ERRORS, 0.1 if "unsent" in str(txn_id) else 0.7)
            rows += [
                (
                    txn_id or "stray",
                    ts + delay,
                    topic,
                    *self.with_nulls(position),
                    error,
                )
            ] * self.often(1, [2], 0.9)
        return rows

    def ranges(self, messages: list[tuple]) -> list[tuple]:
        rows = []
        for batch_id in self.sample(range(500), 70):
            _, _, topic, partition, offset, *_ = self.choice(
                messages[:200] + messages[290:400] + messages[470:560]
            )
            end_offset = offset + self.choice([-3, 0, 1, 2, 5, 8, 13, 40])
            start_offset = offset - self.often(0, [2**15, 2**36], 0.95)
            rows.append(
                (
                    batch_id,
                    START,
                    topic,
                    partition,
                    start_offset,
                    end_offset,
                    self.often(START, [None], 0.8),
                )
            )
        return [*rows, (500, *rows[0][1:])]

    def line(self) -> str | None:
        fields = {
            "transaction_id": self.often(self.choice(_IDS), [5, None, ["a"]], 0.9),
            "user_id": self.often("user-007", _EDGE_CASE_USERS, 0.8),
            "amount": self.often(
                12.34, [3, -1e-7, 0.1 + 0.2, 10**30, "1.5", True, None], 0.7
            ),
            "currency": self.often("USD", ["", 978, {"code": "EUR"}], 0.9),
            "timestamp": self.often(
                1_765_152_000,
                [0, -1, 99_999_999_999, 10**11, 17.0, 17.5, "17", 10**25],
                0.7,
            ),
            "source_system": self.choice(["web_pos", 1, None]),
            self.choice(_EXTRA_FIELDS): self.choice(["ok", [1], {"amount": 1}, False]),
        }
        shuffled = dict(self.sample(list(fields.items()), self.often(7, [6], 0.8)))
        text = json.dumps(shuffled, ensure_ascii=self.random() < 0.5)
        variants = [
            None,
            "",
            " \t\r\n",
            text[:-1],
            f"[{text}]",
            text + " x",
            text * 2,
            f"{text},{text}",
            text + "]",
            "17",
        ]
        variants += [
            f" {text}\n",
            text[:-1] + ', "note": 1, "note": 1}',
            text.replace('"', "'"),
        ]
        return self.often(text, variants, 0.7)
