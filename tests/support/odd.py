"""Random tables covering edge cases. All names, messages and corrupt records are synthetic."""

import json
import random

from tests.support import wire
from tests.support.samples import SCHEMAS_BY_ID, START_MICROS, record
from tests.support.tables import DAY, HOUR, MINUTE

TEXTS = (
    "",
    " ",
    "null",
    "Ann",
    "ann",
    "straße",
    "STRASSE",
    "ﬁn",
    "é",
    "e\u0301",
    "😀\uffff",
)
ESCAPED = 'a"\\\n\x1f\t/'
ILL_FORMED = (b"\xff", b"\xfe", b"\xed\xa0\x80", b"a\xe2\x82")
PHRASES = ("magic", "cigma", "ma gic", *TEXTS, ESCAPED)
VALUES = (*PHRASES, *ILL_FORMED, "long " * 4000)
PERSON_IDS = (*(f"p{n}" for n in range(25)), "", "P1", "\ufffd")
FIRST_OFFSETS = (0, 2**32 - 50, 7, 1000)
BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"to":"null"}',
    '{"id":1.50,"from":-0,"to":1E+5,"text":true}',
    '{"id":"m1","from":"a","to":"b","text":"{x"} ',
    '{"id":"m1","from":"a","to":"b","text":"t"}]',
    '{"id":"m1","from":"a","to":"b","text":"t",}',
    '{"id":[],"from":"a","to":"b","text":"t","\\u0069d":"m2"}',
    '{"id":"m1","from":"a","to":"b","text":"t","from":null}',
    '{"id":null,"from":"a","to":"b","text":{"a":1,"a":2}}',
    '{"id":"m1","from":"a","to":"b","text":"t","Text":[]}',
)


def make_edge_case_tables(seed, size=400):
    """Return shuffled rows by table name. A hot key and partition each hold a third of a log."""
    factory = _RowFactory(seed, size)
    tables = {
        "person_log": factory.log("people", factory.person),
        "text_log": factory.log("texts", factory.text),
        "message_log": factory.log("messages", factory.message),
        "subscriber_log": factory.log("subscribers", factory.subscriber),
        "count_log": factory.log("counts", factory.count_update),
        "message_requests": map(factory.request, range(size)),
        "message_store": factory.store(),
        "store_dumps": _make_rows_with_duplicates(factory.dump, size // 4),
        "subscribers": _make_rows_with_duplicates(
            factory.exported_subscriber, size // 4
        ),
        "consumer_commits": _make_rows_with_duplicates(factory.commit, size // 5),
        "lookups": _make_rows_with_duplicates(factory.lookup, size),
        "recent_message_log": factory.log("messages", factory.message),
    }
    return {
        name: sorted(rows, key=lambda _: factory.rng.random())
        for name, rows in tables.items()
    }


def _make_rows_with_duplicates(make_row, count):
    rows = [make_row(index) for index in range(count)]
    return rows + rows[::3]


class _RowFactory:
    def __init__(self, seed, size):
        self.rng, self.size = random.Random(seed), size
        self.msg_ids = [f"m{n}" for n in range(size)] + ["", "M1", "1.50"]
        self.sent = [self.content(index) for index in range(size)]

    def skewed(self, pool):
        return pool[0] if self.rng.random() < 1 / 3 else self.rng.choice(pool)

    def mostly(self, value, alternatives=(None,), chance=0.08):
        return self.rng.choice(alternatives) if self.rng.random() < chance else value

    def instant(self, index):
        base_time = (
            START_MICROS + index * 10 * MINUTE + self.rng.choice((0, 0, 1, -1, MINUTE))
        )
        return self.mostly(base_time, (base_time - DAY, base_time + HOUR, -HOUR - 1))

    def log(self, topic, make_key_value):
        offsets = list(FIRST_OFFSETS)
        for index in range(self.size):
            partition = self.skewed(range(4))
            created_at = self.mostly(self.instant(index))
            yield record(
                offsets[partition], *make_key_value(index), partition, created_at, topic
            )
            offsets[partition] += self.mostly(1, (2, 30))

    def framed(self, key, schema_ids, fields):
        """Return a key and an Avro value with that ID; either may be wrong, corrupt or null."""
        defaults_by_type = {
            "string": self.skewed(VALUES),
            "int": self.rng.choice((0, 34, -(2**31), 2**31 - 1)),
            "boolean": self.rng.random() < 0.5,
        }
        schema_id = self.mostly(self.rng.choice(schema_ids), (12,), 0.01)
        fields = {**fields, "id": key}
        value = wire.encode_avro_frame(
            schema_id,
            *(fields.get(n, defaults_by_type[t]) for n, t in SCHEMAS_BY_ID[schema_id]),
        )
        corrupt_values = (
            b"",
            b"\1" + value,
            value[:-1],
            value[:5] + b"\1",
            wire.encode_avro_frame(99, "x"),
        )
        value = self.mostly(
            self.mostly(value, (None, value + b"extra")), corrupt_values, 0.02
        )
        return self.mostly(key, (None, *PERSON_IDS, *ILL_FORMED)), value

    def person(self, _):
        names = {
            "name": self.skewed(PHRASES[:5]),
            "lastname": self.mostly("Lee", VALUES),
        }
        return self.framed(self.skewed(PERSON_IDS), (1, 11, 13), names)

    def subscriber(self, _):
        return self.framed(self.skewed(PERSON_IDS), (2, -7), {})

    def text(self, _):
        return self.mostly(self.skewed(VALUES)), self.mostly(self.skewed(VALUES))

    def count_update(self, index):
        total = self.mostly(
            index // 4 + self.rng.randint(0, 2), (-1, -(2**63), 2**63 - 1), 0.2
        )
        value = self.mostly(wire.encode_count(total), (None, b"", b"123456789"))
        return self.mostly(self.skewed(VALUES)), value

    def content(self, index):
        """Return message fields. Early IDs are unique so loads can progress before a conflict."""
        duplicate_ids = [] if index < self.size // 4 else self.msg_ids[-6:]
        return {
            "id": self.skewed([self.msg_ids[index], *duplicate_ids]),
            "from": self.skewed(PERSON_IDS),
            "to": self.skewed(PERSON_IDS[:3]),
            "text": self.skewed((*TEXTS, ESCAPED)),
        }

    def message(self, index):
        fields = self.mostly(self.sent[index], [self.content(index)], 0.2)
        return self.framed(fields["id"], (3, 14), fields)

    def request(self, index):
        body = self.mostly(json.dumps(self.sent[index]), BODIES, 0.3)
        return index * 3 - 9, self.instant(index), self.mostly("app"), body

    def store(self):
        pools = (PERSON_IDS, PERSON_IDS, (*TEXTS, ESCAPED))
        for msg_id in self.msg_ids[self.size // 5 :: 2]:
            yield msg_id, *(self.mostly(self.skewed(pool)) for pool in pools)
        for n in range(60):
            yield f"chain-{n}", f"c{n * 7 % 61}", f"c{(n + 1) * 7 % 61}", "next"
        yield "note", "loner", "loner", "to self"

    def dump(self, dump_id):
        valid_entries = (
            json.dumps(self.rng.choice(self.sent)) for _ in range(dump_id % 5)
        )
        entries = ", ".join(
            self.mostly(entry, BODIES[2:], 0.3) for entry in valid_entries
        )
        document = '{"messages": 1,\n "messages": [' + entries + '], "more": {}}'
        invalid_documents = (
            None,
            document + "x",
            '{"messages": "[]"}',
            f"[{document}]",
        )
        return dump_id, self.mostly(document, invalid_documents)

    def exported_subscriber(self, _):
        pools = (PERSON_IDS, TEXTS, (34, 0, 64, -(2**31)), (True, False))
        return tuple(self.mostly(self.skewed(pool)) for pool in pools)

    def commit(self, commit_id):
        group = self.skewed(("loader", "Loader", f"rare-{commit_id}"))
        topic = self.rng.choice(("messages", "people", "unheard-of"))
        partition = self.rng.randrange(5)
        offset = FIRST_OFFSETS[partition % 4] + self.rng.randrange(-5, 300)
        return (
            commit_id,
            group,
            topic,
            partition,
            self.mostly(offset, chance=0.2),
            START_MICROS,
        )

    def lookup(self, lookup_id):
        kind = self.rng.choice(("message", "person", "name", "phrase"))
        pool = {"message": self.msg_ids[::-1], "person": PERSON_IDS}.get(kind, PHRASES)
        return (
            lookup_id,
            kind,
            self.mostly(self.skewed(pool), (None, "absent", "\ufffd")),
        )
