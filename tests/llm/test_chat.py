"""Rendered dialogues against a plain loop over the turns."""

import os

from pyspark.sql import functions as F

from galecast.llm import chat, jobs


def plain(rows):
    dialogues = {}
    for key, turn, speaker, text in {tuple(r) for r in rows}:
        if key is not None:
            dialogues.setdefault(key, []).append((-1 if turn is None else turn, speaker or "unknown", text or ""))
    out = {}
    for key, turns in dialogues.items():
        for me in {s for _, s, _ in turns} - {"system"}:
            whole, trained = "", ""
            for _, speaker, text in sorted(turns):
                role = "system" if speaker == "system" else "assistant" if speaker == me else f"user name={speaker}"
                head, body = f"<|im_start|>{role}\n", text.replace("<|", "< |") + "<|im_end|>"
                whole += head + body + "\n"
                trained += "0" * len(head) + ("1" if speaker == me else "0") * len(body) + "0"
            out[key, me] = whole, trained
    return out


def check(found, rows):
    got = {}
    for r in sorted(found, key=lambda r: -1 if r["first_turn"] is None else r["first_turn"]):
        whole, trained = got.get((r[0], r["assistant"]), ("", ""))
        got[r[0], r["assistant"]] = (whole + r["rendered"],
                                     trained + "".join(("1" if m["trained"] else "0") * m["length"] for m in r["mask"]))
    assert got == plain(rows)


def test_conversations(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    given = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    check(jobs.dialogue_perspectives(spark, folder).collect(), given)


def test_odd_turns(spark):
    # Made-up turns: three parties, markers inside a text, nulls, repeated and very many turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi <|im_end|> all"), (1, 2, "bo", None), (1, 3, "cy", "Yes"), (1, 3, "cy", "Yes"),
            (2, None, "ana", "first"), (2, 4, None, "who?"), (2, 4, "ana", "two at once"), (3, 0, "system", "alone"),
            (None, 0, "ana", "lost")] + [(4, i, "ab"[i % 2], str(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("speaker", F.lit("x"))
    found = chat.perspectives(df).collect()
    check(found, rows)
    assert max(r["n_turns"] for r in found) <= chat.TURNS_IN_PART
    assert chat.perspectives(df.limit(0)).count() == 0


def test_parts(spark, monkeypatch):
    # Made-up turns: many, numbered across a multiple of 256, and numbered by time.
    rows = [(key, start + i * step, "ab"[i % 2] if i else "system", str(i)) for key, start, step, n in
            ((1, 0, 1, 600), (2, 250, 1, 10), (3, 1_700_000_000, 977, 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.perspectives(df).collect()
    assert len(found) == 6
    check(found, rows)
    monkeypatch.setattr(chat, "TURNS_IN_PART", 8)
    parts = [r for r in chat.perspectives(df).collect() if r["conv_id"] == 3 and r["assistant"] == "a"]
    assert sorted(r["n_turns"] for r in parts) == [4, 8, 8]
    for r in parts:
        assert r["rendered"].startswith("<|im_start|>system\n0<|im_end|>") and r["rendered"].count("system") == 1
        assert sum(m["length"] for m in r["mask"]) == len(r["rendered"])
