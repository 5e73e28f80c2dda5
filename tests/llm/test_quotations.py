"""Reply links from quotations; all messages are made up for the test."""

from __future__ import annotations

from spamsift.llm.quotations import link_quotations


def test_nested_quotations(spark):
    rows = [
        (1, "Shall we meet?\nTuesday suits me."),
        (2, "Other topic.\nThanks"),
        (3, "Yes.\nThanks\n\n> Shall we meet?\r\n> Tuesday  suits ME."),
        (4, "Yes.\nThanks\n> Other topic.\n> Thanks"),
        (5, "Good.\n> Yes.\n> Thanks\n> > Other topic.\n> > Thanks"),
        (6, "Only this line?\n> Tuesday suits me."),
        (7, "> a text that nobody wrote"),
        (8, None), (9, ""), (9, ""), (None, "> Other topic."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "1 as reply_to", "2 as passage")
    found = link_quotations(messages.repartition(3)).collect()
    assert len(found) == len(rows)
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in found if r.message_id} == {
        1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (2, 4), 6: (1, 1), 7: (7, None), 8: (8, None), 9: (9, None)}
    assert {r.message_id: r.text for r in found}[3] == "Yes.\nThanks"
    order = [r.message_id for r in found if r.conversation_id == 2]
    assert order == [2, 4, 5]
    assert link_quotations(messages.limit(0)).count() == 0


def test_equal_openings_and_copied_conversations_stay_apart(spark):
    turns = ["Hi", "Hello, what is it?", "My bill.", "Which one?", "The last.", "Paid."]
    rows, expected = [], {}
    for first in (10, 20, 30):
        own = turns if first < 30 else ["Hi", "Hello, what is it?", "A parcel.", "Which one?", "The last.", "Paid."]
        for i in range(len(own)):
            quoted = ["> " * k + own[i - k] for k in range(1, 4) if k <= i]
            rows.append((first + i, "\n".join([own[i], *quoted])))
            expected[first + i] = (first, first + i - 1 if i else None)
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string").repartition(3)).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in found} == expected
