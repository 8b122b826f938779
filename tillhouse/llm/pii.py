"""Pseudonymize PII with a corpus-wide one-to-one mapping from entities to surrogates.

An entity gets the same surrogate regardless of location or formatting. Surrogates are unique and
never match a real entity in the corpus. The first pass finds the distinct entities and resolves
surrogate collisions in Spark. Nearly all entities keep their first surrogate, which any task can
compute locally, so the second pass needs only the overrides. These are broadcast if their estimated
size fits the threshold, and otherwise joined to the texts that need them.
"""

from itertools import count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.pii_entities import find_mentions
from tillhouse.llm.pii_surrogates import match_mention_format, surrogate
from tillhouse.llm.tasks import map_batches, map_texts, select_id_and_text
from tillhouse.operators.joins import (
    join_on,
    join_salted,
    estimate_size_bytes,
    salt_bitmask,
)
from tillhouse.operators.reshape import union_all
from tillhouse.sources.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_PASS = 8
_MENTIONS_SCHEMA = "row long, kind string, value string"
_RESULT_SCHEMA = "text string, entities array<struct<kind:string,start:long,end:long>>"


def pseudonymize_pii(
    documents: DataFrame,
    secret: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``n_entities`` and ``entities`` per input row.

    ``entities`` holds the ``kind``, ``start`` and ``end`` of each surrogate, with offsets in code
    points of the new text. Covers street, email, IP and MAC addresses; phone, card, account and
    social security numbers; secrets and private keys; and person names that start with a title or
    a common given name. All other text is unchanged, and null text stays null. The result is
    deterministic for a given corpus and secret.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    sc = documents.sparkSession.sparkContext
    broadcast_secret = sc.broadcast(secret)
    texts = select_id_and_text(documents, id_column, text_column).withColumns(
        {"row": xxhash64("doc_id", "text"), "is_null": isnull("text")}
    )
    mentions = materialize(
        map_texts(texts.select("row", "text"), _list_mentions, _MENTIONS_SCHEMA)
    )
    entities = materialize(mentions.groupBy(*_ENTITY_KEY).agg(salt_bitmask("row")))
    overrides = assign_surrogates(entities, broadcast_secret).filter("attempt > 0")

    if estimate_size_bytes(overrides) <= broadcast_bytes:
        global_overrides = {
            (row.kind, row.value): row.surrogate for row in overrides.collect()
        }
        texts_with_overrides = texts.withColumn(
            "exceptions", lit(None).cast("array<string>")
        )
    else:
        overrides_by_row = (
            join_salted(
                mentions, entities.join(overrides, _ENTITY_KEY), _ENTITY_KEY, "row"
            )
            .groupBy("row")
            .agg(collect_set(struct(*_ENTITY_KEY, "surrogate")).alias("exceptions"))
        )
        global_overrides = {}
        texts_with_overrides = texts.join(overrides_by_row, "row", "left")
    broadcast_overrides = sc.broadcast(global_overrides)

    def pseudonymize_batch(batch: pa.RecordBatch) -> dict:
        results = []
        for text, entries in zip(
            batch["text"].to_pylist(), batch["exceptions"].to_pylist()
        ):
            row_overrides = {
                (entry["kind"], entry["value"]): entry["surrogate"]
                for entry in entries or ()
            }
            results.append(
                _replace_mentions(
                    text,
                    row_overrides or broadcast_overrides.value,
                    broadcast_secret.value,
                )
            )
        passthrough = {name: batch[name] for name in ("doc_id", "is_null")}
        return passthrough | dict(zip(("text", "entities"), zip(*results)))

    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, is_null boolean, {_RESULT_SCHEMA}"
    return map_texts(
        texts_with_overrides.drop("row"), pseudonymize_batch, schema
    ).select(
        "doc_id",
        when(~col("is_null"), col("text")).alias("text"),
        size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def assign_surrogates(entities: DataFrame, secret: Broadcast) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate``, with its ``attempt``.

    Each pass generates the next candidates for every unassigned entity and selects the first
    available one. On a collision, the smallest entity key wins and the others retry next pass.
    """
    pending = entities.select(*_ENTITY_KEY)
    assignments = []
    reserved = [entities.select(col("value").alias("surrogate"))]
    for pass_index in count():
        attempts = range(pass_index * _ATTEMPTS_PER_PASS + 1)[-_ATTEMPTS_PER_PASS:]
        available = join_on(
            _generate_surrogate_candidates(pending, secret, attempts),
            union_all(reserved),
            "surrogate",
            "anti",
        )
        assigned = materialize(
            available.groupBy(*_ENTITY_KEY)
            .agg(
                F.min("attempt").alias("attempt"),
                min_by("surrogate", "attempt").alias("wish"),
            )
            .groupBy(col("wish").alias("surrogate"))
            .agg(F.min(struct(*_ENTITY_KEY, "attempt")).alias("winner"))
            .select("winner.*", "surrogate")
        )
        assignments.append(assigned)
        reserved.append(assigned.select("surrogate"))
        pending = materialize(pending.join(assigned, _ENTITY_KEY, "anti"))
        if pending.isEmpty():
            return union_all(assignments)


def _generate_surrogate_candidates(
    entities: DataFrame, secret: Broadcast, attempts: range
) -> DataFrame:
    def generate_candidates(batches):
        for batch in batches:
            yield [
                (kind, value, attempt, surrogate(secret.value, kind, value, attempt))
                for kind, value in zip(
                    batch["kind"].to_pylist(), batch["value"].to_pylist()
                )
                for attempt in attempts
            ]

    schema = "kind string, value string, attempt int, surrogate string"
    return map_batches(entities, generate_candidates, schema)


def _list_mentions(batch: pa.RecordBatch) -> list[tuple]:
    rows = zip(batch["row"].to_pylist(), batch["text"].to_pylist())
    return list(
        {
            (row_id, mention.kind, mention.value)
            for row_id, text in rows
            for mention in find_mentions(text)
        }
    )


def _replace_mentions(
    text: str, overrides: dict[tuple, str], secret: bytes
) -> tuple[str, list[tuple]]:
    parts, spans, last_end, offset = [], [], 0, 0
    for start, end, kind, value in find_mentions(text):
        surrogate_value = overrides.get((kind, value)) or surrogate(
            secret, kind, value, 0
        )
        replacement = match_mention_format(kind, text[start:end], surrogate_value)
        parts += [text[last_end:start], replacement]
        spans.append((kind, start + offset, start + offset + len(replacement)))
        last_end = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[last_end:]]), spans
