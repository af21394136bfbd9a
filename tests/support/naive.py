"""Brute-force reference implementations of the built-in queries, not designed to scale.

Each function has the name of the query it checks and takes the tables from ``tables.load``.
"""

import math
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

from tests.support import wire
from tests.support.tables import AVRO_LOG_SCHEMAS, DAY, HOUR, MINUTE, group_by
from tests.support.wire import encode_avro_frame, text, to_upper_hex

TOPIC = "events-message-v1"


def anagram(value):
    return "".join(sorted(value.replace(" ", "")))


def day_of(timestamp):
    return date(1970, 1, 1) + timedelta(days=timestamp // DAY)


def lookups_of_kind(data, kind):
    return {
        (row.lookup_id, row.wanted) for row in data.lookups if row.lookup_kind == kind
    }


def phrases(data):
    return [(text(r.rec_value), r) for r in data.text_log if r.rec_value is not None]


def store_keys(data):
    return {
        "anagrams": [(anagram(value), r) for value, r in phrases(data)],
        "names": [(r.fields[1], r) for r in data.people],
        "people": [(r.id, r) for r in data.people if r.key == r.id],
    }


def key_counts(data, store):
    return Counter(key for key, _ in store_keys(data)[store])


def first_person_per_id(data):
    return dict(reversed(store_keys(data)["people"]))


def hex_key_value(record):
    return to_upper_hex(record.rec_key), to_upper_hex(record.rec_value)


def decode_count(record):
    is_decodable = record.rec_value is not None and len(record.rec_value) == 8
    return int.from_bytes(record.rec_value, signed=True) if is_decodable else None


def most_common(counts):
    return min(counts.items(), key=lambda item: (-item[1], item[0]))


def non_null_timestamps(records):
    return [r.created_at for r in records if r.created_at is not None]


def build_count_log(counts):
    for key, total in counts.items():
        for count in range(1, total + 1):
            yield key, count, to_upper_hex(wire.encode_count(count))


def consumer_group_offsets(data):
    """Yield the committed offset and records for every partition of each group's topics."""
    commits = sorted(data.consumer_commits, key=lambda commit: commit.commit_id)
    committed = {
        (c.group_name, c.topic, c.partition_no): c.next_offset for c in commits
    }
    for (topic, partition), records in group_by(
        data.records, lambda r: (r.topic, r.partition_no)
    ).items():
        for group in {c.group_name for c in commits if c.topic == topic}:
            yield (group, topic, partition), committed.get(
                (group, topic, partition)
            ), records


def components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def message_edges(data):
    return [(sender, to) for _, sender, to, _ in data.stored.values() if sender and to]


def decode_text_log(data):
    return [
        (*r.position, r.created_at, r.key, text(r.rec_value)) for r in data.text_log
    ]


def uppercase_stream(data):
    for r in data.text_log:
        yield *r.position, r.key, (
            None if r.rec_value is None else text(r.rec_value).upper()
        )


def anagram_counts(data):
    return build_count_log(key_counts(data, "anagrams"))


def anagram_totals(data):
    for key, entries in group_by(
        store_keys(data)["anagrams"], lambda item: item[0]
    ).items():
        yield key, len(entries), *entries[-1][1].position


def caseless_anagram_counts(data):
    return Counter(anagram(value.upper()) for value, _ in phrases(data)).items()


def anagram_classes(data):
    for key, values in group_by((value for value, _ in phrases(data)), anagram).items():
        if len(set(values)) > 1:
            yield key, len(values), len(set(values)), *most_common(Counter(values))


def count_by_key(data):
    return Counter(r.key for _, r in phrases(data) if r.key is not None).items()


def find_first_by_value(data):
    first_match = {
        value: (True, *r.position, r.key) for value, r in reversed(phrases(data))
    }
    return [
        (lookup_id, *first_match.get(phrase, (False, None, None, None)))
        for lookup_id, phrase in lookups_of_kind(data, "phrase")
    ]


def decode_mixed_schema_log(data):
    defaults = {
        ("middlename", "string"): "",
        ("birth_year", "int"): -1,
        ("verified", "boolean"): False,
    }
    for r in data.people:
        optional_fields = (
            r.written.get(field, default) for field, default in defaults.items()
        )
        yield *r.position, wire.extract_schema_id(
            r.rec_value
        ), *r.fields, *optional_fields


def uppercase_people(data):
    for r in data.person_log:
        if r.verdict == "tombstone":
            yield *r.position, r.key, None, None, None, None
        elif r.verdict == "ok":
            uppercased = [field.upper() for field in r.fields]
            yield *r.position, r.key, *uppercased, to_upper_hex(
                encode_avro_frame(1, *uppercased)
            )


def people_audit_lines(data):
    return [(*r.position, " ".join(r.fields)) for r in data.people]


def dedup_people(data):
    for r in first_person_per_id(data).values():
        yield *r.fields, *r.position, to_upper_hex(encode_avro_frame(1, *r.fields))


def people_directory(data):
    return [
        (*r.fields, *r.position, r.created_at)
        for r in first_person_per_id(data).values()
    ]


def dedup_drop_audit(data):
    first_by_id = first_person_per_id(data)
    for r in data.person_log:
        if r.verdict != "ok":
            verdict = "tombstone" if r.verdict == "tombstone" else "undecodable"
        elif r.key != r.id:
            verdict = "null_key" if r.key is None else "key_mismatch"
        elif first_by_id[r.id] is r:
            verdict = "kept"
        else:
            verdict = (
                "same_repeat"
                if first_by_id[r.id].fields == r.fields
                else "changed_repeat"
            )
        yield *r.position, r.id, verdict


def dedup_with_expiry(data):
    last_emitted_at = {}
    for key, r in store_keys(data)["people"]:
        if (
            r.created_at is not None
            and r.created_at >= last_emitted_at.get(key, -math.inf) + DAY
        ):
            last_emitted_at[key] = r.created_at
            yield *r.position, r.created_at, *r.fields


def person_history(data):
    events = (
        r
        for r in data.person_log
        if r.key is not None and (r.key == r.id or r.rec_value is None)
    )
    for key, records in group_by(events, lambda r: r.key).items():
        versions, current = [], None
        for r in records:
            if current and current["fields"] == r.fields:
                current["records"] += 1
                continue
            if current:
                current["to"] = r.created_at
            current = None
            if r.verdict == "ok":
                current = {
                    "fields": r.fields,
                    "records": 1,
                    "from": r.created_at,
                    "to": None,
                }
                versions.append(current)
        for version_no, v in enumerate(versions, start=1):
            yield key, version_no, *v["fields"][1:], v["records"], v["from"], v[
                "to"
            ], v is current


def compact_person_log(data):
    latest = {
        (r.partition_no, r.rec_key): r for r in data.person_log if r.rec_key is not None
    }
    return [
        (*r.position, r.created_at, *hex_key_value(r))
        for r in latest.values()
        if r.rec_value is not None
    ]


def repartition_by_name(data):
    for partition, people in group_by(
        data.people, lambda r: wire.get_partition_for_key(r.fields[1], 16)
    ).items():
        for offset, r in enumerate(people):
            yield *r.position, r.fields[1], partition, offset, to_upper_hex(r.rec_value)


def count_by_name(data):
    return key_counts(data, "names").items()


def same_name_counts(data):
    return build_count_log(key_counts(data, "names"))


def count_changelog_backfill(data):
    for name, people in group_by(data.people, lambda r: r.fields[1]).items():
        for count, r in enumerate(people, start=1):
            yield *r.position, name, count


def top_names(data):
    by_name = group_by((r.fields for r in data.people), lambda fields: fields[1])
    for rank, name in enumerate(
        sorted(by_name, key=lambda n: (-len(by_name[n]), n))[:100], start=1
    ):
        ids, _, lastnames = zip(*by_name[name])
        yield rank, name, len(ids), len(set(ids)), len(set(lastnames))


def distinct_people_by_name(data):
    return Counter(
        r.fields[1].upper() for r in first_person_per_id(data).values()
    ).items()


def hourly_name_counts(data):
    timestamped = (r for r in data.people if r.created_at is not None)
    hourly_counts = Counter(
        (r.created_at // HOUR * HOUR, r.fields[1]) for r in timestamped
    )
    return [(*key, count) for key, count in hourly_counts.items()]


def decode_count_log(data):
    for r in data.count_log:
        failure_reason = "tombstone" if r.rec_value is None else "bad_size"
        verdict = failure_reason if decode_count(r) is None else "ok"
        yield *r.position, r.key, verdict, decode_count(r)


def count_changelog_audit(data):
    valid_records = (
        r for r in data.count_log if r.key is not None and decode_count(r) is not None
    )
    for key, records in group_by(valid_records, lambda r: r.key).items():
        counts = [decode_count(r) for r in records]
        deltas = Counter(
            max(-1, min(curr - prev, 2)) for prev, curr in pairwise(counts)
        )
        yield key, len(counts), deltas[1], deltas[2], deltas[0], deltas[-1], max(counts)


def restore_counts(data):
    latest = {
        r.key: r
        for r in data.count_log
        if r.rec_value is None or decode_count(r) is not None
    }
    for key, r in latest.items():
        if key is not None and r.rec_value is not None:
            yield key, decode_count(r), *r.position


def resume_name_counts(data):
    restored_counts = Counter({key: count for key, count, *_ in restore_counts(data)})
    new_counts = key_counts(data, "names")
    for name in {*restored_counts, *new_counts}:
        total = restored_counts[name] + new_counts[name]
        yield name, restored_counts[name], new_counts[name], (
            total if total < 2**63 else None
        )


def state_size(data):
    return [(store, len(key_counts(data, store))) for store in store_keys(data)]


def lookup_count_state(data):
    for kind, store, key_fn in (
        ("name", "names", str),
        ("phrase", "anagrams", anagram),
    ):
        counts = key_counts(data, store)
        for lookup_id, lookup_value in lookups_of_kind(data, kind):
            if lookup_value is not None and key_fn(lookup_value) in counts:
                yield lookup_id, kind, key_fn(lookup_value), counts[
                    key_fn(lookup_value)
                ]


def lookup_dedup_state(data):
    first_by_id = first_person_per_id(data)
    return [
        (lookup_id, *first_by_id[key].fields)
        for lookup_id, key in lookups_of_kind(data, "person")
        if key in first_by_id
    ]


def state_growth_fit(data):
    for store, entries in store_keys(data).items():
        day_keys = [
            (r.created_at // DAY, key) for key, r in entries if r.created_at is not None
        ]
        cumulative_keys = [
            [key for day, key in day_keys if day <= end]
            for end in sorted(dict(day_keys))
        ]
        if len(cumulative_keys) < 2:
            yield store, len(cumulative_keys), None, None, None
            continue
        x, y = zip(
            *(
                (math.log(len(keys)), math.log(len(set(keys))))
                for keys in cumulative_keys
            )
        )
        slope, intercept = statistics.linear_regression(x, y)
        yield store, len(x), intercept, slope, math.exp(
            intercept + slope * math.log(10 * len(day_keys))
        )


def read_json_messages(data):
    return [(req.request_id, *req.fields) for req in data.accepted]


def validate_messages(data):
    return [
        (req.request_id, 400 if req.reason else 202, req.reason)
        for req in data.message_requests
    ]


def ingest_messages(data):
    return [
        (
            req.request_id,
            TOPIC,
            req.fields[0],
            to_upper_hex(encode_avro_frame(3, *req.fields)),
        )
        for req in data.accepted
    ]


def message_round_trip(data):
    store = {req.fields[0]: req.fields for req in reversed(data.accepted)} | data.stored
    return [
        (req.request_id, *store[req.fields[0]], store[req.fields[0]] == req.fields)
        for req in data.accepted
    ]


def client_rejection_rates(data):
    groups = group_by(
        data.message_requests, lambda req: (day_of(req.received_at), req.client_app)
    )
    for key, requests in groups.items():
        accepted_ids = [req.fields[0] for req in requests if not req.reason]
        rejected = len(requests) - len(accepted_ids)
        yield *key, len(requests), rejected, rejected / len(requests), len(
            set(accepted_ids)
        )


def lost_messages(data):
    logged_messages = {r.fields for r in data.messages}
    logged_ids = {r.id for r in data.messages}
    for req in data.accepted:
        if req.fields not in logged_messages:
            reason = "content_absent" if req.fields[0] in logged_ids else "id_absent"
            yield req.request_id, req.received_at, req.client_app, req.fields[0], reason


def request_publish_match(data):
    messages_by_id = group_by(data.messages, lambda r: r.id)
    for req in data.accepted:
        for r in messages_by_id[req.fields[0]]:
            if (
                r.created_at is not None
                and -MINUTE <= r.created_at - req.received_at <= 10 * MINUTE
            ):
                yield req.request_id, *r.position, r.id, r.created_at - req.received_at


def materialize_messages(data):
    return [(*r.position, *r.fields) for r in data.messages]


def insert_new_messages(data):
    logged = {r.id: (*r.fields, "log") for r in reversed(data.messages)}
    return (
        logged | {key: (*fields, "store") for key, fields in data.stored.items()}
    ).values()


def insert_until_conflict(data):
    seen_ids, halted_partitions = set(), set()
    for r in (r for r in data.message_log if r.verdict != "tombstone"):
        if r.verdict != "ok":
            outcome = "undecodable"
        elif r.id in data.stored:
            outcome = "stored_id"
        else:
            outcome = "repeated_id" if r.id in seen_ids else "inserted"
        seen_ids.add(r.id)
        if r.partition_no not in halted_partitions:
            yield *r.position, outcome, *r.fields
        if outcome != "inserted":
            halted_partitions.add(r.partition_no)


def upsert_messages(data):
    store = dict(data.stored)
    for r in data.message_log:
        if r.verdict == "ok":
            store[r.id] = r.fields
        elif r.verdict == "tombstone":
            store.pop(r.key, None)
    for key, fields in store.items():
        status_if_matched = "unchanged" if data.stored.get(key) == fields else "updated"
        yield *fields, status_if_matched if key in data.stored else "inserted"


def message_conflicts(data):
    for key, records in group_by(data.messages, lambda r: r.id).items():
        versions = [r.fields for r in records] + (
            [data.stored[key]] if key in data.stored else []
        )
        if len(versions) > 1:
            num_distinct = len(set(versions))
            first_position = records[0].position
            yield key, len(
                records
            ), key in data.stored, num_distinct, num_distinct == 1, *first_position


def post_messages(data):
    for records in group_by(data.message_log, lambda r: r.partition_no).values():
        for r in (r for r in records if r.verdict != "tombstone"):
            if r.verdict != "ok":
                break
            status = 409 if r.id in data.stored else 201
            yield *r.position, status, wire.serialize_json(
                zip(wire.MESSAGE_FIELDS, r.fields)
            )
            if status != 201:
                break


def enrich_messages(data):
    names_by_id = {key: r.fields[1:] for key, r in first_person_per_id(data).items()}
    for r in data.messages:
        sender, recipient = (
            names_by_id.get(person_id, (None, None)) for person_id in r.fields[1:3]
        )
        yield *r.position, *r.fields[:3], *sender, *recipient


def conversation_sessions(data):
    timestamped = sorted(
        (r for r in data.messages if r.created_at is not None),
        key=lambda r: r.created_at,
    )
    for pair, records in group_by(
        timestamped, lambda r: tuple(sorted(r.fields[1:3]))
    ).items():
        sessions = [[records[0]]]
        for prev, r in pairwise(records):
            if r.created_at - prev.created_at > 30 * MINUTE:
                sessions.append([])
            sessions[-1].append(r)
        for session in sessions:
            sent_by_a = sum(r.fields[1] == pair[0] for r in session)
            yield *pair, session[0].created_at, session[-1].created_at, len(
                session
            ), sent_by_a


def load_store_dumps(data):
    store = {}
    for dump in sorted(data.store_dumps, key=lambda dump: dump.dump_id):
        document = wire.parse_json(dump.dump_json)
        entries = document.get("messages") if isinstance(document, dict) else None
        for index, entry in enumerate(entries if isinstance(entries, list) else []):
            if isinstance(entry, dict) and wire.scalar(entry.get("id")) is not None:
                fields = [wire.scalar(entry.get(name)) for name in wire.MESSAGE_FIELDS]
                store.setdefault(fields[0], (*fields, dump.dump_id, index))
    return store.values()


def lookup_messages(data):
    for lookup_id, msg_id in lookups_of_kind(data, "message"):
        yield lookup_id, 200 if msg_id in data.stored else 404, *data.stored.get(
            msg_id, (None,) * 4
        )


def export_message_store(data):
    return [
        (key, wire.serialize_json(zip(wire.MESSAGE_FIELDS, fields)))
        for key, fields in data.stored.items()
    ]


def messages_to_compact_json(data):
    for key, fields in data.stored.items():
        yield key, wire.serialize_json(
            member for member in zip(wire.MESSAGE_FIELDS, fields) if member[1]
        )


def republish_store(data):
    for key, fields in data.stored.items():
        if None in fields:
            yield key, wire.MESSAGE_FIELDS[fields.index(None)], None
        else:
            yield key, None, to_upper_hex(encode_avro_frame(3, *fields))


def publish_subscribers(data):
    for s in data.subscribers:
        fields = (s.subscriber_id, s.subscriber_name, s.age, s.is_qa_automation)
        if None not in fields:
            yield s.subscriber_id, to_upper_hex(encode_avro_frame(2, *fields))


def decode_subscriber_log(data):
    return [(*r.position, r.key, r.verdict, *r.fields) for r in data.subscriber_log]


def replay_log(data):
    for (group, _, _), committed, records in consumer_group_offsets(data):
        for r in records:
            if r.log_name == "message_log" and (
                committed is None or r.offset_no >= committed
            ):
                yield group, *r.position, *hex_key_value(r)


def dead_letter_records(data):
    for r in data.records:
        if r.log_name in AVRO_LOG_SCHEMAS and r.verdict not in ("ok", "tombstone"):
            yield r.log_name, *r.position, r.verdict, *hex_key_value(r)


def migrate_message_schema(data):
    for r in data.message_log:
        if r.verdict == "tombstone":
            yield *r.position, r.created_at, *hex_key_value(r)
        elif r.verdict == "ok":
            priority = r.written.get(("priority", "int"), 3)
            urgent = r.written.get(("urgent", "boolean"), False)
            value = encode_avro_frame(
                70001, *r.fields[:3], priority, r.fields[3], urgent
            )
            yield *r.position, r.created_at, to_upper_hex(r.rec_key), to_upper_hex(
                value
            )


def trim_consumed_logs(data):
    group_offsets = group_by(consumer_group_offsets(data), lambda entry: entry[0][1:])
    for name, log in group_by(data.records, lambda r: r.log_name).items():
        retention_cutoff = max(non_null_timestamps(log), default=0) - 7 * DAY
        for partition, records in group_by(log, lambda r: r.partition_no).items():
            required_offsets = (
                r.offset_no
                for r in records
                if (r.created_at is not None and r.created_at >= retention_cutoff)
                or any(
                    committed is None or committed <= r.offset_no
                    for _, committed, _ in group_offsets[r.topic, partition]
                )
            )
            start_offset = next(required_offsets, records[-1].offset_no + 1)
            removed_sizes = [
                len(r.rec_value or b"") for r in records if r.offset_no < start_offset
            ]
            yield name, partition, start_offset, len(records) - len(removed_sizes), len(
                removed_sizes
            ), sum(removed_sizes)


def schema_usage(data):
    registry = {
        row.schema_id: (row.subject, row.version_no) for row in data.schema_registry
    }
    framed_records = (
        r
        for r in data.records
        if r.log_name in AVRO_LOG_SCHEMAS
        and r.verdict not in ("tombstone", "bad_header")
    )
    for key, records in group_by(
        framed_records, lambda r: (r.log_name, wire.extract_schema_id(r.rec_value))
    ).items():
        time_range = (
            agg_fn(non_null_timestamps(records), default=None) for agg_fn in (min, max)
        )
        num_decodable = sum(r.verdict == "ok" for r in records)
        yield *key, *registry.get(key[1], (None, None)), len(
            records
        ), num_decodable, *time_range


def consumer_lag(data):
    for key, committed, records in consumer_group_offsets(data):
        unread = [r for r in records if committed is None or r.offset_no >= committed]
        end_offset = max(r.offset_no for r in records) + 1
        yield *key, committed, end_offset, len(unread), min(
            non_null_timestamps(unread), default=None
        )


def partition_profile(data):
    for key, records in group_by(
        data.records, lambda r: (r.log_name, r.partition_no)
    ).items():
        counts = Counter(r.rec_key for r in records)
        null_counts = counts.pop(None, 0), sum(r.rec_value is None for r in records)
        offset_range = records[0].offset_no, records[-1].offset_no
        value_bytes = sum(len(r.rec_value or b"") for r in records)
        yield *key, len(records), *offset_range, *null_counts, value_bytes, len(
            counts
        ), max(counts.values(), default=0)


def offset_gaps(data):
    for key, records in group_by(
        data.records, lambda r: (r.log_name, r.partition_no)
    ).items():
        for prev_offset, next_offset in pairwise(r.offset_no for r in records):
            if next_offset - prev_offset > 1:
                yield *key, prev_offset + 1, next_offset - 1, next_offset - prev_offset - 1


def record_size_quantiles(data):
    non_tombstones = (r for r in data.records if r.rec_value is not None)
    for name, records in group_by(non_tombstones, lambda r: r.log_name).items():
        sizes = sorted(len(r.rec_value) for r in records)
        for per_mille in (500, 900, 990, 999):
            yield name, per_mille, len(sizes), sizes[
                math.ceil(len(sizes) * per_mille / 1000) - 1
            ]


def keys_across_partitions(data):
    for key, records in group_by(data.person_log, lambda r: r.rec_key).items():
        partition_counts = Counter(r.partition_no for r in records)
        if key is not None and len(partition_counts) > 1:
            top_partition, top_count = most_common(partition_counts)
            yield to_upper_hex(key), len(partition_counts), len(
                records
            ), top_partition, len(records) - top_count


def late_records(data):
    stream_times = {}
    for r in (r for r in data.person_log if r.created_at is not None):
        stream_time = stream_times[r.partition_no] = max(
            stream_times.get(r.partition_no, r.created_at), r.created_at
        )
        if stream_time - r.created_at > 10 * MINUTE:
            yield *r.position, r.created_at, stream_time, stream_time - r.created_at


def daily_replay_offsets(data):
    for partition, records in group_by(
        data.message_log, lambda r: r.partition_no
    ).items():
        timestamped = [r for r in records if r.created_at is not None]
        for day in {
            timestamp // DAY * DAY
            for timestamp in non_null_timestamps(data.message_log)
        }:
            start_offset = min(
                (r.offset_no for r in timestamped if r.created_at >= day), default=None
            )
            num_replayed = sum(
                start_offset is not None and r.offset_no >= start_offset
                for r in records
            )
            yield partition, day_of(day), start_offset, num_replayed


def mixed_id_clusters(data):
    component_by_node = components(
        [(r.key, r.id) for r in data.people if r.key and r.id and r.key != r.id]
    )
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def messaging_groups(data):
    component_by_node = components(message_edges(data))
    message_counts = Counter(
        id(component_by_node[sender]) for sender, _ in message_edges(data)
    )
    return [
        (node, min(component), len(component), message_counts[id(component)])
        for node, component in component_by_node.items()
    ]


def correspondent_rank(data):
    edges = [(src, dst) for src, dst in message_edges(data) if src != dst]
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_share = sum(
            score / len(nodes) for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def upper_values(data):
    return uppercase_stream(data)


def upper_fields(data):
    return [(*r.position, r.key, *map(str.upper, r.fields)) for r in data.people]


def key_by_anagram(data):
    return [(*r.position, anagram(value), value) for value, r in phrases(data)]


def key_by_name(data):
    return [(*r.position, r.fields[1], *r.fields) for r in data.people]


def key_by_id(data):
    return [(key, *fields) for key, fields in data.stored.items()]


def filter_key_matches_id(data):
    return [(*r.position, *r.fields) for r in data.people if r.key == r.id]


def flatten_messages(data):
    return materialize_messages(data)


def encode_string_log(data):
    for r in data.text_log:
        parts = (r.key, text(r.rec_value))
        yield *r.position, *(
            None if part is None else to_upper_hex(part.encode()) for part in parts
        )


def encode_count_log(data):
    for name, total in key_counts(data, "names").items():
        yield to_upper_hex(name.encode()), to_upper_hex(wire.encode_count(total))
