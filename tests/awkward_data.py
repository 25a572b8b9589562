"""Generators for small input tables in which most rows are edge cases.

All data is synthetic, including the malformed JSON and the tampered ledger. IDs are drawn from small pools
to force collisions, one hot trade and one hot chain hold a third of the rows, ``seq`` values overlap across
feeds, and timestamps are coarse-grained so that they tie and hit every boundary.
"""

import json
import os
import random
from datetime import timedelta, timezone

from tallystick.schemas import APPROVED_TOPIC, FEEDS, ORDER, RESULTS_TOPIC, Feed
from tests.brute_force import canonicalize_json, group_rows, compute_link_hash
from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
_EDGE_CASE_STRINGS = [
    "",
    " ",
    'quo"te',
    "back\\slash",
    "tab\t\x1f\x7f",
    "Zélün",
    "ｚ",
    "💱",
    "null",
    "~x",
    "a/b",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025",
    "2025-02-30T10:15:00Z",
    "2025-03-11T25:61:00Z",
    "07/03/2025",
]
_EDGE_CASE_PRICES = [
    None,
    0.0,
    -0.0,
    -3.5,
    NAN,
    INFINITY,
    -INFINITY,
    2.675,
    1.005,
    2e-5,
    1e7,
    1e15,
    2e23,
]
_EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "7",
        "-0",
        "10.0",
        "10.5",
        "1E2",
        "-0.0",
        "1e400",
        "9223372036854775808",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "[]",
        '["BTC"]',
        '{"a": 1, "a": {"b": null}}',
        '""',
        '"BUY"',
        '"buy"',
    ),
    *(
        '"10"',
        '" 10 "',
        '"10.0"',
        '"1_000"',
        '"1e2"',
        '"nAn"',
        '"-inf"',
        '"1d"',
        '"12,50"',
        '"true"',
    ),
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{'a': 1}",
    '{"a": +INF}',
    "{} {}",
    "{null: 1}",
]


class _RowFactory(random.Random):
    def __init__(self, seed: int, in_step: bool):
        super().__init__(seed)
        self.in_step = in_step
        self.undamaged: dict[int, dict] = {}

    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.08
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def pooled(self, prefix: str, pool_size: int) -> str | None:
        """Draw an ID from a pool of ``pool_size``, skewed so that the first is chosen a third of the time."""
        index = 0 if self.random() < 1 / 3 else self.randrange(pool_size)
        return self.mostly([f"{prefix}-{index}"], [None, None, *_EDGE_CASE_STRINGS])

    def arrival(self, seq: int):
        return at(
            minutes=30
            * (
                seq // 2
                + (0 if self.in_step else self.mostly([0], [-120, -48, 48, 96]))
            )
        )

    def members(self, feed: Feed, seq: int) -> dict:
        trade_id = self.pooled("TRD", 45)
        event_time = self.arrival(seq) - timedelta(
            minutes=self.choice([0, 0, 30, 30.001, 90, 900, -60])
        )
        tz = timezone(timedelta(minutes=self.choice([0, -300, 345])))
        timestamp_strings = [
            event_time.astimezone(tz).isoformat(),
            f"{event_time:%FT%T.%f}",
            f"{event_time:%FT%T}Z",
        ]

        def generate_stage_id(prefix: str) -> str | None:
            shared_ids = [None, "", *(f"ID-{index}" for index in range(40))]
            return self.mostly([f"{prefix}-{trade_id}-{self.randrange(2)}"], shared_ids)

        values = {
            "event_id": self.mostly(
                [f"EVT-{self.randrange(600)}"], [None, "", "EVT-0", "EVT-0"], 0.2
            ),
            "event_type": self.mostly([feed.defaults["event_type"]], [None, ""]),
            "trade_id": trade_id,
            "source_network": self.mostly(
                [feed.defaults["source_network"], "east"], [None, *_EDGE_CASE_STRINGS]
            ),
            "customer_id": self.pooled("CUST", 14),
            "asset": self.mostly(
                ["AAPL", "AAPL", "BTC"], [None, "aapl", "QVEX", "MSFT"]
            ),
            "side": self.mostly(["BUY", "SELL"], [None, "buy"]),
            "quantity": self.mostly([1, 2, 3, 1000], [None, 0, -5, 3_000_000_000]),
            "price": self.mostly([100.0, 101.5, 90.0], _EDGE_CASE_PRICES, 0.2),
            "execution_price": self.mostly(
                [100.0, 101.5, 101.51, 98.5], _EDGE_CASE_PRICES, 0.2
            ),
            "currency": self.mostly(["USD"], [None, "EUR"]),
            "execution_id": generate_stage_id("EXE"),
            "settlement_id": generate_stage_id("SET"),
            "custody_event_id": generate_stage_id("CUS"),
            "status": self.mostly(
                list(feed.choices.get("status", [None])), [None, "settled", ""], 0.15
            ),
            "reason": self.choice([None, None, "", "hold", "ｚ", "💱"]),
            feed.time_column: self.mostly(timestamp_strings, _INVALID_TIMESTAMPS, 0.15),
        }
        return {name: values[name] for name in feed.members}

    def feed_rows(self, feed: Feed) -> list[dict]:
        rows = []
        for seq in self.sample(range(-50, 750), 240):
            fields = self.mostly(
                [self.members(feed, seq)], rows[-5:] or [self.members(feed, seq)]
            )
            rows.append({**fields, "seq": seq, "arrived_at": self.arrival(seq)})
        return rows

    def json_object(self, fields: dict) -> str:
        """Serialize ``fields`` as randomly formatted JSON, with some missing, duplicate, mistyped or extra fields."""
        pairs = [
            (name, json.dumps(value, ensure_ascii=self.random() < 0.5))
            for name, value in fields.items()
        ]
        pairs = [
            pair
            for pair in pairs
            if self.random() > (0.7 if pair[1] == "null" else 0.01)
        ]
        while self.random() < 0.35:
            name = self.choice(
                [*fields, "quantity", "price", "Trade_ID", "closed", "broken", "é", ""]
            )
            pairs.append((name, self.choice(_EDGE_CASE_JSON_VALUES)))
        self.shuffle(pairs)
        colon, comma, padding = self.choice(
            [(":", ",", ""), (": ", ", ", ""), (" :\t", " ,\n", " \r\n")]
        )
        return padding.join(
            [
                "",
                "{",
                comma.join(json.dumps(name) + colon + text for name, text in pairs),
                "}",
                "",
            ]
        )

    def message(self, seq: int) -> dict:
        feed = self.choice([*FEEDS, ORDER, ORDER])
        topic = feed.topic
        fields = self.members(feed, seq)
        if feed is ORDER and self.random() < 0.5:
            topic = APPROVED_TOPIC
            fields = {**fields, "validation_status": "APPROVED"}
        elif self.random() < 0.15:
            flag_fields = ("has_approved_order", "has_execution", "is_complete")
            status_fields = (
                "settlement_status",
                "custody_status",
                "reconciliation_status",
            )
            topic = self.mostly([RESULTS_TOPIC], ["ops.heartbeats"])
            fields = {
                "trade_id": self.pooled("TRD", 12),
                **{flag: self.random() < 0.8 for flag in flag_fields},
            }
            fields |= {
                name: self.choice([None, "PENDING", "SETTLED"])
                for name in status_fields
            }
        payload = self.json_object(fields)
        invalid_payloads = [
            payload[: self.randrange(len(payload))],
            payload + "x",
            "{ }",
            self.choice(_NON_OBJECT_PAYLOADS),
        ]
        return {
            "seq": seq,
            "topic": topic,
            "msg_key": self.mostly([fields["trade_id"]], [None, "", "other"]),
            "msg_value": self.mostly([payload], invalid_payloads, 0.12),
            "arrived_at": self.arrival(seq),
        }

    def ledger(self, messages: list[dict]) -> list[dict]:
        approved_payloads = [
            m["msg_value"]
            for m in messages
            if m["topic"] == APPROVED_TOPIC and canonicalize_json(m["msg_value"])
        ]
        rows, head_hashes = [], {}
        for index, ledger_id in enumerate(
            sorted(self.sample(range(-20, 400), 150)) + [10**15, 10**15 + 1]
        ):
            generated_payload = self.json_object(
                {**self.members(ORDER, index), "validation_status": "APPROVED"}
            )
            payload = self.mostly(
                [generated_payload, canonicalize_json(generated_payload)],
                approved_payloads,
                0.2,
            )
            parsed = json.loads(payload)
            string_fields = (
                {k: v for k, v in parsed.items() if isinstance(v, str)}
                if isinstance(parsed, dict)
                else {}
            )
            chain_id = string_fields.get("customer_id", "CUST-0")
            row = {
                "ledger_id": ledger_id,
                "chain_id": chain_id,
                **{
                    name: string_fields.get(name, "")
                    for name in (
                        "event_id",
                        "event_type",
                        "source_network",
                        "validation_status",
                    )
                },
                "payload": self.choice([payload, canonicalize_json(payload)]),
                "previous_hash": head_hashes.get(chain_id),
                "event_hash": compute_link_hash(
                    head_hashes.get(chain_id), canonicalize_json(payload)
                ),
                "created_at": self.mostly(
                    [at(hours=index - 50).replace(tzinfo=None)], [None]
                ),
            }
            head_hashes[chain_id] = row["event_hash"]
            rows.append(row)
        self.undamaged = {row["ledger_id"]: dict(row) for row in rows}
        for row in self.sample(rows, 24):
            row.update(
                self.tampering(
                    row,
                    [other for other in rows if other["chain_id"] == row["chain_id"]],
                )
            )
        return self.sample(rows, len(rows) - 4)

    def replica(self, ledger: list[dict]) -> list[dict]:
        """Build a ledger replica with most tampering reverted, new tampering added, and some chains truncated or extended."""
        rows = [
            dict(
                self.undamaged.get(row["ledger_id"], row)
                if self.random() < 0.8
                else row
            )
            for row in ledger
        ]
        rows += [
            row
            for row in self.undamaged.values()
            if row["ledger_id"] not in {r["ledger_id"] for r in ledger}
        ]
        for row in self.sample(rows, 8):
            row.update(self.tampering(row, rows))
        for row in self.sample(rows, 4):
            row.update(
                payload="{}", event_hash=compute_link_hash(row["previous_hash"], "{}")
            )
        chains = sorted(
            group_rows(
                sorted(rows, key=lambda row: row["ledger_id"]),
                lambda row: row["chain_id"],
            ).items()
        )
        retained_rows = [
            row
            for index, (_, chain) in enumerate(chains)
            for row in chain[: -1 if index % 4 == 0 else None]
        ]
        extra_rows = [chain[-1] for _, chain in chains[1::4]] + [
            {**rows[0], "chain_id": "CUST-new"}
        ]
        return retained_rows + [
            {**row, "ledger_id": 2 * 10**15 + index}
            for index, row in enumerate(extra_rows)
        ]

    def tampering(self, row: dict, chain: list[dict]) -> dict:
        return self.choice(
            [
                {"payload": row["payload"][:-9]},
                {"payload": self.choice(["[1.0, 1E2]", "null", "{}"])},
                {
                    "event_hash": self.choice(
                        [
                            row["event_hash"].upper(),
                            "",
                            self.choice(chain)["event_hash"],
                        ]
                    )
                },
                {"previous_hash": self.choice([None, "", row["event_hash"]])},
                {"previous_hash": self.choice(chain)["event_hash"]},
                {"event_type": "edited", "rejection_reason": "edited"},
            ]
        )

    def anchor(self, row: dict) -> dict:
        return {
            "chain_id": self.mostly([row["chain_id"]], ["CUST-lost"]),
            "ledger_id": row["ledger_id"] + self.mostly([0], [1, -1, 1000], 0.25),
            "event_hash": self.mostly([row["event_hash"]], ["0" * 64], 0.2),
            "saved_at": at(days=self.randrange(3)),
        }

    def opening_state(self, trade_number: int) -> dict:
        return {
            "trade_id": f"TRD-{trade_number}",
            "has_approved_order": self.random() < 0.5,
            "has_execution": self.random() < 0.5,
            "execution_id": self.choice([None, "EXE-old"]),
            "settlement_status": self.choice([None, "SETTLED", "FAILED"]),
            "settlement_reason": self.choice([None, "old"]),
            "custody_status": self.choice([None, "DELIVERED", "BLOCKED"]),
            "custody_reason": self.choice([None, "old"]),
            "last_seq": self.randrange(-100, 900),
        }


def generate_edge_case_tables(in_step: bool = False) -> dict[str, list[dict]]:
    """Generate all input tables, unsorted. With ``in_step``, arrival times are non-decreasing in ``seq``.

    Set the ``TEST_SEED`` environment variable to generate a different dataset.
    """
    factory = _RowFactory(int(os.environ.get("TEST_SEED", "1")), in_step)
    messages = [factory.message(seq) for seq in factory.sample(range(-50, 750), 600)]
    ledger = factory.ledger(messages)
    return {
        **{feed.table: factory.feed_rows(feed) for feed in FEEDS},
        "topic_messages": messages,
        "ledger_events": ledger,
        "ledger_anchors": [
            factory.anchor(row)
            for row in factory.choices(factory.sample(ledger, 20), k=40)
        ],
        "opening_states": [
            factory.opening_state(trade_number) for trade_number in range(0, 60, 2)
        ],
        "ledger_replica": factory.replica(ledger),
    }
