"""Conversations from quoting mails; all mails are made up for the test."""

import random

from pyspark.sql import functions as F

from dealflow.llm.quotations import TELLING_WORDS, first_messages, levels, link_quotations


def test_levels():
    assert levels("a\n> b\n>> c\n> > d\n >e\n") == [(0, "a"), (1, "b"), (2, "c"), (2, "d"), (1, "e"), (0, "")]


def test_conversations(spark):
    rows = [
        (1, "Hello all"), (2, "Hello all"),                              # equal first messages: the earlier one counts
        (3, "Fine, thanks\n> hello   ALL"),
        (4, "Good\n> Fine, thanks\n> > Hello all"),
        (5, "First part.\n\nSecond part."), (6, "On this:\n> Second part.\nI agree"),
        (7, "Yes"), (8, "Yes\n> Good\n>> Fine, thanks\n>>> Hello all"), (9, "And?\n> Yes\n>> Good\n>>> Fine, thanks\n>>>> Hello all"),
        (10, "> never sent"), (11, None), (12, ""), (12, ""), (None, "lost id\n> Hello all"), (13, "later\n> later"),
        (14, "x " * 50_000 + "\n> Yes"),
    ]
    mails = spark.createDataFrame(rows, "message_id long, text string").withColumn("parent", F.lit(1))
    found = link_quotations(mails).collect()
    assert len(found) == len(rows)
    place = {r.message_id: (r.conversation_id, r.parent_id) for r in found}
    assert place == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (1, 3), 5: (5, None), 6: (5, 5), 7: (7, None), 8: (1, 4),
                     9: (1, 8), 10: (10, None), 11: (11, None), 12: (12, None), None: (None, None), 13: (13, None), 14: (7, 7)}
    text = {r.message_id: r.text for r in found}
    assert text[6] == "On this:\nI agree" and text[10] == "" and text[11] is None
    assert link_quotations(mails.where("false")).count() == 0


def parents(spark, rows):
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    return {r.message_id: r.parent_id for r in found if r.parent_id is not None}


def test_equal_answers_are_told_apart_by_what_they_quote(spark):
    assert parents(spark, [
        (1, "Rain today"), (2, "Thanks!\n> Rain today"),
        (3, "Snow"), (4, "Sun\n> Snow"), (5, "Thanks!\n> Sun\n>> Snow"),
        (6, "Welcome\n> Thanks!\n>> Sun"),                  # the oldest quote is left out
        (7, "Sure\n> Thanks!\n>> Sun\n>>> Snow, they said"),  # the oldest quote is edited
        (8, "Why?\n> Thanks!"),
    ]) == {2: 1, 4: 3, 5: 4, 6: 5, 7: 5, 8: 2}


def test_deeper_quotes_link_when_the_answered_message_is_missing(spark):
    assert parents(spark, [
        (1, "Shall we meet?"), (2, "At noon\n> Shall we meet?"),
        (3, "Fine\n> never stored\n>> At noon\n>>> Shall we meet?"),  # the nearest that is there
        (4, "Where?\n>> Shall we meet?"),
        (5, "Here\n> lost\n>> lost too\n>>> Shall we meet?"),
    ]) == {2: 1, 3: 2, 4: 1, 5: 1}


def test_few_words_link_only_with_their_context(spark):
    long = "we could take the early train to the coast"
    assert parents(spark, [
        (1, "Rain today"), (2, "Thanks!\n> Rain today"), (3, "Snow in the hills"),
        (4, "Sure\n> Thanks!\n>> Snow in the hills"),       # the answered mail is missing; another conversation has a "Thanks!"
        (5, "Sure\n> Thanks!\n>> Fog at sea"),              # nothing of its conversation is left
        (6, "Agreed"), (7, "Fine\n> Agreed\n>> Fog at sea"),  # without quotes of its own, it may be the one
        (8, f"{long}\n> Rain today"), (9, f"Yes\n> {long}\n>> Rain [cut]"),
        (10, "One.\n\nTwo.\n> Rain today"), (11, "Ah\n> Two.\n>> Rain today"), (12, "Ah\n> Two.\n>> Fog at sea"),
    ]) == {2: 1, 4: 3, 7: 6, 8: 1, 9: 8, 10: 1, 11: 10}


def plain_parents(rows):
    """Every mail compared with every earlier one, by its texts instead of hashes."""
    def parse(text):
        texts, paragraphs, last = [], [], None
        for level, line in levels(text):
            words = line.split()
            if words:
                texts += [[] for _ in range(level + 1 - len(texts))]
                texts[level] += words
                if last == level:
                    paragraphs[-1][1].extend(words)
                else:
                    paragraphs.append((level, list(words)))
            last = level if words else None
        return texts, paragraphs

    mails, found = [(key, *parse(text)) for key, text in sorted(rows)], {}
    for i, (key, texts, paragraphs) in enumerate(mails):
        matches = []
        for other, own, own_paragraphs in mails[:i]:
            parts = [words for level, words in own_paragraphs if level == 0]
            for level in range(1, len(texts)):
                text, below, rest = texts[level], texts[level + 1:level + 2], texts[level:]
                below = below if below != [[]] else []
                long = len(text) >= TELLING_WORDS
                matches += [(0, level, 0, other)] * (own == rest) + [(0, level, 1, other)] * (own[:len(rest)] == rest)
                if text:
                    matches += [(0, level, 2, other)] * (own[:1 + len(below)] == [text, *below])
                    matches += [(0, level, 3, other)] * (long and own[:1] == [text]) + [(1, level, 3, other)] * (not long and own == [text])
                for at, part in paragraphs:
                    if at == level and part in parts:
                        matches += [(0, level, 4, other)] * (not below or own[1:2] == below)
                        matches += [(0, level, 5, other)] * (len(part) >= TELLING_WORDS)
        if matches:
            found[key] = min(matches)[-1]
    return found


def test_links_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    texts = ["yes", "no", "thanks", "a b c d e f g h i", "p q\n\nyes", "a b c d e f g h i\n\nno"]
    rows = []
    for key in range(300):
        quoted = draw.choice(rows)[1] if rows and draw.random() < 0.8 else None
        lines = [] if quoted is None else [f">{line}" for line in quoted.split("\n")]
        lines = [line for line in lines if draw.random() > 0.1 and line.count(">") <= draw.choice([2, 4])]
        rows.append((key, "\n".join([draw.choice(texts), *lines])))
    expected = plain_parents(rows)
    assert len(expected) > 150 and parents(spark, rows) == expected


def test_long_conversations(spark):
    links = spark.range(1, 300).selectExpr("id", "case when id = 200 then 0 when id > 250 then 3 else id - 1 end as parent")
    found = {r.id: r.first for r in first_messages(links.where("id <> 100")).collect()}
    assert found == {k: 100 if 100 < k < 200 else 0 for k in range(1, 300) if k != 100}
