"""Operators on text corpora against plain Python versions, over small and odd rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitemod.llm import contamination
from sitemod.llm.components import connected_components
from sitemod.llm.contamination import find_contamination, n_hit_words
from sitemod.llm.licenses import NOTICES, find_licenses
from sitemod.llm.mixing import mix_documents
from sitemod.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from sitemod.llm.preference import format_preferences
from sitemod.llm.repetition import judge_repetition, repetition_measures
from sitemod.llm.sharding import add_shards, assign_shards
from sitemod.llm.token_counts import add_token_counts
from sitemod.llm.toxicity import add_toxicity, train_toxicity
from sitemod.llm.web_text import extract_main_text, read_page

WORDS = "the a river stone light under morning walks slowly green house of and with some older letters Über été 42 x-ray don't ¿qué? 中文".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", ", "]) for _ in range(n))


def _texts() -> list[str | None]:
    """Plain, repeated, slightly changed, short, empty, missing and very long texts."""
    base = [_prose(i, 120) for i in range(12)]
    changed = [t.replace("river", "lake", 1) for t in base[:4]]
    half = " ".join(base[0].split()[:60]) + " " + _prose(99, 60)
    return [*base, base[0], base[0], *changed, half, "two words", "Two words", "one", "", " \n", None, _prose(7, 60_000), "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """The last two rows repeat one document; a column has the name of a result."""
    rows = [(i, t, ["en", "fr", None][i % 3], f"s{i % 2}", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, rows[5][1], None, None, None)], SCHEMA).repartition(3)


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs):
    sets = [_shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b) > 0:
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicate_groups(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got if r["doc_id"] is not None} == {
        (i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))
    }
    alone = [r for r in got if r["doc_id"] is None]
    assert [(r["component_id"], r["kept"]) for r in alone] == [(None, True)] and len(got) == docs.count()
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *(i for i, g in enumerate(group) if i == g)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (5, 4)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 150)}


def test_repetition_counts_equal_plain_python(docs):
    got = {r["doc_id"]: r for r in judge_repetition(repetition_measures(docs, keep=["doc_id"])).collect() if r["doc_id"] is not None}
    for i, text in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
    assert got[1]["kept"] and not got[len(_texts()) - 1]["kept"]


def test_copied_passages_below_the_base_limit_are_rejected(spark):
    def text(seed: int, passage: int) -> str:
        rng = random.Random(seed)
        words = ["".join(rng.choice("aeinorst") for _ in range(6)) for _ in range(200)]
        return " ".join([*words, *words[20 : 20 + passage]])

    # 0, 9 and 16 words that come twice are 0, 8 and 15 hundredths of the text.
    rows = spark.createDataFrame([(i, text(i, (0, 9, 16)[i % 3])) for i in range(30)], "doc_id long, text string")
    for row in judge_repetition(repetition_measures(rows)).collect():
        assert not row["base_failed"] and row["kept"] == (row["doc_id"] % 3 != 2)


def test_contamination_marks_whole_passages_of_the_original(spark, docs):
    texts = _texts()
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[3])[20:34]
    passage = re.sub("[a-z]+", lambda m: m[0].upper(), " -- ".join(words))
    items = spark.createDataFrame([(1, passage), (1, passage), (2, "Two, words!"), (None, ""), (3, None), (4, "!?")], "item_id int, text string")
    found = find_contamination(docs, items).withColumn("hit", n_hit_words())
    rows = {r["doc_id"]: r for r in found.collect() if r["doc_id"] is not None}
    assert found.columns[:2] == ["doc_id", "text"] and rows[3]["lang"] == "en"
    for i in (texts.index("two words"), texts.index("Two words")):
        assert (rows[i]["hit"], rows[i]["items"], rows[i]["n_words"]) == (2, ["2"], 2)
        assert texts[i][rows[i]["passages"][0]["start"] : rows[i]["passages"][0]["end"]].lower() == "two words"
    assert rows[3]["hit"] >= 10 and rows[3]["items"] == ["1"]
    assert rows[texts.index(None)]["n_words"] == 0 and not rows[1]["passages"]
    assert find_contamination(docs, items.where("false")).where(F.size("passages") > 0).count() == 0


def test_passages_are_the_same_for_one_block_of_items_and_for_several(spark, docs, monkeypatch):
    words = re.findall(r"\w+", _texts()[2])
    items = spark.createDataFrame([(i, " ".join(words[i : i + 12])) for i in range(0, 60, 5)], "item_id int, text string").coalesce(1)

    def found() -> list:
        return sorted((str(r["doc_id"]), r["n_words"], r["passages"], sorted(r["items"])) for r in find_contamination(docs, items, keep=["doc_id"]).collect())

    whole = found()
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 150)
    assert found() == whole and max(len(r[3]) for r in whole) > 5


def test_token_counts_equal_the_library(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in add_token_counts(docs, path).collect():
        text = row["text"] or ""
        assert (row["n_tokens"], row["n_bytes"]) == (len(library.encode(text)), len(text.encode()))


def test_toxicity_learns_insults_and_their_forms(spark):
    rng = random.Random(1)
    insults = ["blorg", "blorgish", "blorger"]  # made up for this test
    rows = [(i, _prose(i, 40) + (rng.choice(insults) if i % 4 == 0 else "") + " " + _prose(-i - 1, 40), int(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame([*rows, (5000, None, 0), (5001, "", 0)], "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id < 900")
    scored = add_toxicity(table.drop("toxic"), train_toxicity(table, labels), keep=["doc_id"])
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert sum((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[900:]) >= 295
    assert 0 <= scores[5000] == scores[5001] < 0.5
    assert len(scored.where("score is null or score < 0 or score > 1").take(1)) == 0


def test_licenses_are_found_anywhere_and_slightly_changed(spark):
    long = _prose(1, 5000)
    texts = {"MIT": f"{long} released under the MIT license {long}", "MIT text": long + NOTICES["MIT text"].replace("modify, merge", "change, merge"), "": long}
    table = spark.createDataFrame([*texts.items(), ("", None), ("", "")], "name string, text string")
    for row in find_licenses(table).collect():
        assert {m["license"] for m in row["licenses"]} == {row["name"]} - {""}
        for match in row["licenses"]:
            assert row["text"][match["start"] : match["end"]].lower().startswith(NOTICES[match["license"]].lower()[:12])


def test_the_right_version_of_a_license_wins(spark):
    filler = _prose(4, 300)
    both = f"{NOTICES['GPL-2.0']} {filler} {NOTICES['GPL-3.0'].replace('This', 'The')}"
    texts = [(name, f"{filler} {notice} {filler}") for name, notice in NOTICES.items()] + [("GPL-2.0,GPL-3.0", both)]
    inside = {"Apache-2.0 header": {"Apache-2.0"}}
    for row in find_licenses(spark.createDataFrame(texts, "name string, text string")).collect():
        names = set(row["name"].split(","))
        assert names <= {m["license"] for m in row["licenses"]} <= names | inside.get(row["name"], set()), row["name"]


def test_main_text_without_template_and_side_parts(spark):
    def page(i: int) -> str:
        return (
            f"<html><head><title>t</title></head><body><div id=top>Our site of many pages</div><div class='cookie-notice'>Accept {i}</div>"
            f"<nav><a>menu {i}</a></nav><div><h1>Title&nbsp;{i}</h1><p>First   <b>part</b>\n{i} &amp; more<p class=ad>Buy {i}<p>Second<br>part {i}</div>"
            f"<script>var a = '</p>{i}';</script><!-- {i} <p> --><div class=comments><p>I agree {i}</p></div><footer>end</footer></body></html>"
        )

    rows = [(i, f"https://A.example/{i}", page(i)) for i in range(12)] + [(20, None, page(20)), (21, "https://b.example", None), (22, "x", ""), (23, "x", "a < b <")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert got[i]["text"] == f"Title {i}\nFirst part {i} & more\nSecond part {i}"
    assert got[20]["text"].startswith("Our site of many pages\nTitle 20") and got[21]["text"] == got[22]["text"] == ""
    assert got[23]["text"] == "a < b <" and all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_unnamed_boilerplate_of_most_pages_falls_away(spark):
    def page(i: int) -> str:
        offer = "<p>Plant a tree with every order</p><p>Offer ends soon</p>" if i % 4 else ""
        quoted = "<p>Some pages quote this line</p>" if i % 5 == 0 else ""
        return f"<body><div class='page with-sidebar'><h1>Title {i}</h1><p>Text {i}</p>{quoted}{offer}</div><div id=end><p>Made by us</p></div></body>"

    rows = [(i, f"https://shop.example/{i}", page(i)) for i in range(60)] + [(99, "https://other.example/", page(1))]
    pages = spark.createDataFrame([*rows, rows[1]], "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    for sides in (True, False):
        got = {r["page_id"]: r["text"] for r in extract_main_text(pages, sides=sides).collect()}
        for i in range(60):
            assert got[i] == f"Title {i}\nText {i}" + ("\nSome pages quote this line" if i % 5 == 0 else "")
        assert got[99].endswith("Offer ends soon\nMade by us")


def test_names_do_not_hide_the_article():
    def main(page: str) -> list[str]:
        return [text for _, text, is_main in read_page(page)[1] if is_main]

    assert main("<nav>m</nav><main class='content with-sidebar'><p>a</p></main><p>x</p>") == ["a"]
    assert main("<article class=social-policy><div class=article-header><h1>H</h1></div><p>a<div class=comments><article>c</article></div></article>") == ["H", "a"]
    assert main("<div class='sidebar page'><article>a</article></div><div>z</div>") == ["a"]
    assert main("<div class='no-comments post'>a</div><div class=site-header>q</div><div id=ad-slot-3>ad</div><div class=page-ads>b</div>") == ["a"]


def test_preferences_share_the_longest_prefix(spark):
    # Chat turns made up for this test.
    shared = [(0, "system", "Be kind."), (1, "user", "Hi?")]
    sides = {"chosen": [*shared, (2, "assistant", "Hello!"), (3, "user", "Thanks")], "rejected": [*shared, (2, "assistant", None)]}
    rows = [(1, side, *turn, "x") for side, turns in sides.items() for turn in turns]
    rows += [(2, side, *turn, "x") for side in sides for turn in shared] + [(3, "chosen", None, None, None, "x"), (None, "chosen", 0, "user", "?", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string, part string")
    got = format_preferences(turns).orderBy("pair_id", "part", "turn").collect()
    assert [(r["part"], r["train"]) for r in got if r["pair_id"] == 1] == [("chosen", True), ("chosen", False), ("prompt", False), ("prompt", False), ("rejected", True)]
    assert got[0]["text"] == "<|assistant|>\nHello!<|end|>\n"
    assert [r["part"] for r in got if r["pair_id"] == 2] == ["prompt", "prompt"]
    assert [r["part"] for r in got if r["pair_id"] == 3] == ["chosen"]


def test_a_long_conversation_splits_at_its_first_difference(spark):
    # Chat turns made up for this test.
    turns = spark.range(3000).select(
        F.lit(1).alias("pair_id"), F.explode(F.array(F.lit("chosen"), F.lit("rejected"))).alias("side"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("turn "), "id").alias("text"),
    )
    changed = F.when((F.col("side") == "rejected") & F.col("turn").isin(1701, 2900), "no").otherwise(F.col("text"))
    got = format_preferences(turns.withColumn("text", changed)).groupBy("part").agg(F.count("*"), F.min("turn"), F.max("turn"), F.count_if("train"))
    assert {tuple(r) for r in got.collect()} == {("prompt", 1701, 0, 1700, 0), ("chosen", 1299, 1701, 2999, 650), ("rejected", 1299, 1701, 2999, 650)}


def test_mixture_meets_its_targets(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(60)).alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("big").alias("source"), F.when(F.col("id") % 7 == 0, "fr").otherwise("en").alias("lang"),
    )
    mixed = mix_documents(rows, power=0.0)
    for column in ("source", "lang"):
        weights = [r["w"] for r in mixed.groupBy(column).agg(F.sum(F.col("tokens") * F.col("keep_probability")).alias("w")).collect()]
        assert max(weights) / min(weights) < 1.01
    drawn = mixed.where("drawn").groupBy("source").count().toPandas()["count"]
    assert drawn.max() / drawn.min() < 1.3


def test_a_scarce_source_does_not_thin_the_mixture(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(60)).alias("text"),
        F.when(F.col("id") == 0, "stray").when(F.col("id") % 3 == 0, "small").otherwise("big").alias("source"),
        F.when(F.col("id") % 7 < 3, "fr").otherwise("en").alias("lang"),
    )
    got = mix_documents(rows, power=0.0, kept_share=0.6).toPandas()
    expected = got["tokens"] * got["keep_probability"]
    assert abs(expected.sum() / got["tokens"].sum() - 0.6) < 0.001 and abs(got["drawn"].mean() - 0.6) < 0.03
    assert got["keep_probability"][got["source"] == "stray"].tolist() == [1.0]
    # The stray document can't make up a third of the tokens; the other two sources are equal nevertheless.
    for column, values in (("source", ["small", "big"]), ("lang", ["en", "fr"])):
        sums = expected.groupby(got[column]).sum()[values]
        assert sums.max() / sums.min() < 1.01


def test_shards_hold_equal_bytes_and_gapless_slots(spark, docs):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"), F.lit("en").alias("lang"))
    got = assign_shards(rows.withColumn("text", F.when(F.col("doc_id") % 3 != 0, F.concat("text", "doc_id")).otherwise(F.concat(F.lit("text of many "), F.col("doc_id") % 100))), ["lang"]).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert got.groupby("text_hash")["shard"].nunique().max() == 1 and got["text_hash"].nunique() < 2200
    for some in (docs, docs.union(docs.withColumn("lang", F.lit("de")))):
        assert add_shards(some, ["lang", "source"]).count() == some.count()
    by_bytes = assign_shards(rows, ["lang"], target_bytes=int(got["size"].sum()) // 4)
    assert by_bytes.select("shard").distinct().count() in (4, 8)


@pytest.mark.parametrize(
    "job",
    [near_duplicate_groups, drop_near_duplicates, repetition_measures, mix_documents, find_licenses, lambda d: assign_shards(d, ["lang"]), lambda d: add_shards(d, ["lang"]),
     lambda d: find_contamination(d, d.select(F.lit(1).alias("item_id"), "text")), lambda d: add_toxicity(d, train_toxicity(d, d.withColumn("toxic", F.lit(1))))],
)
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.where("false")).count() == 0
