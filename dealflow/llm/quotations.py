"""Turn mails that quote each other into conversations without the quotes.

A reply repeats the message it answers behind ``>`` marks, one more for each level. Every
quoted passage is normalised (case and white space) and hashed, and the hash is looked
up among the hashes of all messages: of the message with its own quotes, with its quotes
down to some level, since replies often leave out the oldest, of its own text alone, and of
its paragraphs, since replies often quote a part. The nearest quote level that matches
names the answered message, or an earlier one if that is missing; within a level the closest
match counts. Few words such as "Thanks!" name no message by themselves: if something is quoted below
them, the answered message must quote it too. Links from reply to answered message form the
conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.sinks.tables import cut_lineage

_MARKS = re.compile(r"(?:[ \t]?>)+")
#: What of a message a hash stands for: all of it, its levels down to one of them, a paragraph of its own text.
WHOLE, UPPER, PARAGRAPH = 0, 1, 2
_BITS = (1 << 64) - 1
#: Weighs each quote level in the hash of several; odd, so that no level is lost.
_STEP = 0x9E3779B97F4A7C15
#: So many words name their message even if the quotes below them were edited.
TELLING_WORDS = 8


def levels(text: str) -> list[tuple[int, str]]:
    """The lines of a mail, each with its quote level and without its marks."""
    out = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        out.append((marks[0].count(">"), line[marks.end():].strip()) if marks else (0, line.strip()))
    return out


def _hash(words: list[str]) -> int:
    """A hash of words; 0 without words."""
    if not words:
        return 0
    return int.from_bytes(hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "little")


def _hashes(lines: list[tuple[int, str]]) -> tuple[list[int], set[tuple[int, int]], set[int]]:
    """Hashes of words, whatever their case and line breaks: of each quote level, and of each paragraph with its level.

    The last part names those of them that stand for at least ``TELLING_WORDS`` words.
    """
    texts: dict[int, list[str]] = {}
    paragraphs: set[tuple[int, int]] = set()
    telling: set[int] = set()

    def hashed(words: list[str]) -> int:
        key = _hash(words)
        if len(words) >= TELLING_WORDS:
            telling.add(key)
        return key

    at, paragraph = 0, []
    for level, line in [*lines, (0, "")]:
        words = line.lower().split()
        if paragraph and (level != at or not words):
            paragraphs.add((at, hashed(paragraph)))
            paragraph = []
        if words:
            at = level
            paragraph += words
            texts.setdefault(level, []).extend(words)
    return [hashed(texts.get(level, [])) for level in range(max(texts, default=-1) + 1)], paragraphs, telling


def _over(text: int, below: int) -> int:
    """The hash of a text with what is quoted below it."""
    return (text + _STEP * below) & _BITS


def _own_keys(texts: list[int], paragraphs: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """What identifies a message: pairs of a kind and a hash."""
    own = {key for level, key in paragraphs if level == 0}
    keys = {(PARAGRAPH, key) for key in own}
    if len(texts) > 1:
        keys |= {(PARAGRAPH, _over(key, texts[1])) for key in own}
    upper, weight = 0, 1
    for text in texts:
        upper = (upper + weight * text) & _BITS
        weight = weight * _STEP & _BITS
        keys.add((UPPER, upper))
    return {(kind, key) for kind, key in keys | {(WHOLE, upper)} if key}


def _quoted_keys(texts: list[int], paragraphs: set[tuple[int, int]], telling: set[int]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """The keys that the quoted messages may have, each with the rank of such a match: its doubt, quote level and closeness.

    Closest is all that is quoted from a level on, then the text of that level with the next,
    then the text alone, then a paragraph. Few words alone don't count where more is quoted below them,
    as a message with other quotes is another one; in doubt, one without quotes counts, after all other matches.
    """
    ranks: dict[tuple[int, int], tuple[int, int, int]] = {}

    def offer(kind: int, key: int, *rank: int) -> None:
        ranks[kind, key] = min(rank, ranks.get((kind, key), rank))

    rest = 0
    below = [*texts[1:], 0]
    for level in range(len(texts) - 1, 0, -1):
        text = texts[level]
        rest = _over(text, rest)
        offer(WHOLE, rest, 0, level, 0)
        offer(UPPER, rest, 0, level, 1)
        if text:
            offer(UPPER, _over(text, below[level]), 0, level, 2)
            if text in telling:
                offer(UPPER, text, 0, level, 3)
            else:
                offer(WHOLE, text, 1, level, 3)
    for level, key in paragraphs:
        if level:
            offer(PARAGRAPH, _over(key, below[level]), 0, level, 4)
            if key in telling:
                offer(PARAGRAPH, key, 0, level, 5)
    return ranks


def first_messages(links: DataFrame) -> DataFrame:
    """The message at the start of each answer's conversation: columns ``id`` and ``first``.

    ``links`` holds each answer once, with the message that it answers: ``id``, ``parent``. In
    every round all answers whose start is still open take over what the message they have
    reached knows, which doubles the distance covered: a conversation of a thousand
    answers in a row takes ten rounds.
    """
    answers = links.select(F.col("id").alias("reached"), F.lit(True).alias("open"))
    known = cut_lineage(links.withColumnRenamed("parent", "reached").join(answers, "reached", "left")
                        .select("id", "reached", F.coalesce("open", F.lit(False)).alias("open")))
    while not known.where("open").isEmpty():
        further = known.select(F.col("id").alias("reached"), F.col("reached").alias("next"), F.col("open").alias("next_open"))
        moved = known.where("open").join(further, "reached").select("id", F.col("next").alias("reached"), F.col("next_open").alias("open"))
        known = cut_lineage(known.where("not open").union(moved))
    return known.select("id", F.col("reached").alias("first"))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Conversations in reply order, each message without its quotes.

    Ids grow with the time of a message; a message can only answer an earlier one. Of
    several messages that match a quotation equally closely, the earliest counts. If the
    answered message is missing, the nearest one that is quoted with it takes its place. Fewer
    than ``TELLING_WORDS`` words link to a message only if it quotes the same below them.

    Returns a row per row of ``messages``: ``conversation_id`` (the id of its first message),
    the id, ``parent_id`` (null for first messages and those whose quotes match nothing) and
    ``text`` (the lines without quote marks). Ordered by conversation and id, every
    message comes after the one it answers. A null text stays null and starts a conversation
    of its own, as does a null id. Rows with equal ids share their place. Other columns
    are ignored.
    """
    key = [("kind", pa.int32()), ("hash", pa.int64())]
    ranked = [("doubt", pa.int32()), ("level", pa.int32()), ("closeness", pa.int32()), *key]
    signed = lambda value: value - (value >> 63 << 64)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, keys, quoted = [], [], []
            for text in batch.column(1).to_pylist():
                lines = levels(text or "")
                own.append(None if text is None else "\n".join(line for level, line in lines if level == 0).strip())
                found = _hashes(lines)
                keys.append([{"kind": k, "hash": signed(h)} for k, h in _own_keys(*found[:2])])
                quoted.append([{"doubt": doubt, "level": level, "closeness": c, "kind": k, "hash": signed(h)}
                               for (k, h), (doubt, level, c) in _quoted_keys(*found).items()])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(own, pa.string()), pa.array(keys, pa.list_(pa.struct(key))),
                pa.array(quoted, pa.list_(pa.struct(ranked)))], names=["id", "text", "keys", "quoted"])

    parsed = cut_lineage(messages.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        parse, "id bigint, text string, keys array<struct<kind: int, hash: bigint>>, "
               "quoted array<struct<doubt: int, level: int, closeness: int, kind: int, hash: bigint>>"))
    known = parsed.where("id is not null")
    # One row for each hash, however many messages have it.
    originals = known.select("id", F.inline("keys")).groupBy("kind", "hash").agg(F.min("id").alias("parent"))
    asked = known.select("id", F.inline("quoted"))
    links = cut_lineage(asked.join(originals, ["kind", "hash"]).where("parent < id").groupBy("id").agg(
        F.min(F.struct("doubt", "level", "closeness", "parent")).alias("best")).select("id", "best.parent"))
    return (parsed.select("id", "text").join(links.join(first_messages(links), "id"), "id", "left")
            .select(F.coalesce("first", "id").alias("conversation_id"), F.col("id").alias(id_col),
                    F.col("parent").alias("parent_id"), "text")
            .orderBy("conversation_id", id_col))
