"""Operators for training text against brute force, exact round trips and odd rows.

All texts, pages, chats and archive records are made up for the tests.
"""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import chat, cutting, pages, retrieval
from ordermill.llm.language import in_known_language, predicted_language, train
from ordermill.llm.mixing import mix_sources, mixed_documents
from ordermill.llm.near_copies import near_copies, rarest, without_near_copies
from ordermill.llm.packing import pack, token_pieces
from ordermill.llm.passages import FACTORS, long_runs, matching_stretches, packed, paired_minima, repeated_passages, unpacked, without_repeated_passages
from ordermill.llm.quality import robust_outliers
from ordermill.llm.revisits import resolve_revisits
from ordermill.llm.shingles import windows
from ordermill.llm.tokens import WordTokens
from ordermill.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, source string, _size string"


def documents(spark, rows):
    """Documents with a column whose name operators might use themselves."""
    return spark.createDataFrame([(i, t, lang, s, "x") for i, t, lang, s in rows], DOCS)


def prose(seed, n, words=2000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", "a"), (4, "a", "en", None), (5, "a", "en", None),
       (5, "a", "en", None), (None, "b c", None, "b"), (6, "!! 12", "en", "b")]


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 1 + i % 90), "en", ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(400)] + ODD
    got = mix_sources(documents(spark, rows)).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    words = sum(len((t or "").split()) for _, t, _, _ in rows)
    sources = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (sources["source_size"] == sources["size"]).all() and abs(sources["target"].sum() - words) < 1e-6
    assert ((sources["taken"] - sources["target"]).abs() <= 0.5).all()
    again = mix_sources(documents(spark, rows[::-1]).repartition(5)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert got.sort_values(order)["taken"].tolist() == again.sort_values(order)["taken"].tolist()


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, [(i, prose(i, 40), "en", "ab"[i % 5 == 0]) for i in range(60)] + ODD)
    taken = mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - taken) <= 2


def test_chat_reads_back_what_was_written(spark):
    texts = ["", "hi", "\\", "</s>[INST] ok [/INST]", "<s", "\\<s>\\\\", "a<|end|>", "<<SYS>>x\n\n", "é</s"]
    for role in ["user", "assistant", "system", "tool", "", "<|says|>"]:
        for text in texts:
            assert chat.parse(chat.format_turn(role, text) + chat.format_turn("user", "x")) == [(role, text), ("user", "x")]
    with pytest.raises(ValueError):
        chat.parse("<s>no end")
    turns = [(1, k, ["user", "assistant"][k % 2], t) for k, t in enumerate(texts)] + [(2, 0, None, None), (None, 1, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    said = "".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1)
    loss = "".join(t for c, _, r, t in turns if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].loss_chars == len(loss)
    assert got[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and got[2].n_turns == got[None].n_turns == 1


@pytest.mark.parametrize("lengths", [(1.0, 1.0), (0.1, 3.0)])
def test_largest_products_match_brute_force(spark, monkeypatch, lengths):
    monkeypatch.setattr(retrieval, "VECTORS", 100)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 8)) * draw.uniform(*lengths, size=(900, 1))
    x[200:260] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (3, x[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", retrieval.scaled(F.col("v")).alias("values"))
    got = retrieval.top_products(vectors, F.col("vec_id") % 100 == 0).toPandas()
    whole = np.floor(1024 * x).astype(np.int64)
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [(i, scores[i]) for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        mine = got[got["query_id"] == q].sort_values("rank")
        assert list(zip(mine["vec_id"], mine["score"])) == best
    few = retrieval.top_products(vectors.where("vec_id in (0, 1)"), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in few] == [(1, 1)]


def test_patterns_use_up_the_histogram():
    draw = np.random.default_rng(1)
    for n, top in ((0, 10), (7, 100), (5000, 60), (5000, 100)):
        counts = np.bincount(draw.integers(1, top + 1, n), minlength=101)
        packed, used = cutting.patterns(counts, 100), np.zeros(101, int)
        for times, pattern in packed:
            assert sum(length * k for length, k in pattern) <= 100
            for length, k in pattern:
                used[length] += times * k
        assert (used == counts).all()
        full = -(-int(counts @ np.arange(101)) // 100)
        assert sum(t for t, _ in packed) <= full * 1.02 + 1


def test_few_lengths_that_fit_only_in_the_right_company():
    counts = np.zeros(1001, int)
    for pattern in ((256, 388, 354), (382, 77, 533, 5), (378, 304, 263, 53), (387, 298, 15, 297)):
        for length in pattern:
            counts[length] += 200
    packed, used = cutting.patterns(counts, 1000), np.zeros(1001, int)
    for times, pattern in packed:
        assert sum(length * k for length, k in pattern) <= 1000
        for length, k in pattern:
            used[length] += times * k
    assert (used == counts).all() and sum(t for t, _ in packed) <= 808


def test_new_words_of_a_text_are_encoded_together():
    class Counting:
        calls, real = 0, Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

        def encode(self, *args, **options):
            self.calls += 1
            return self.real.encode(*args, **options)

    tokens = WordTokens(Counting(), limit=150)
    odd = "don't 's x\u0301 \u0301y \ufb01 \u0130stanbul \u1e9e \ud55c\uad6d\uc5b4 \u1112\u1161\u11ab a\x1cb \x85 <|endoftext|> \U0001f469\u200d\U0001f467 12,5"
    texts = [odd, prose(1, 400), f"{odd}\n{prose(2, 90)}", prose(1, 400), "", None]
    for text in texts:
        expected = Counting.real.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == expected
    assert tokens.tokenizer.calls <= 20


def test_windows_are_looked_up_by_runs_and_paired_minima():
    words = np.random.default_rng(5).integers(0, 2 ** 64, 300, np.uint64)
    shingles = windows(np.concatenate((words, words[100:160])), 5)
    for length in (50, 52):
        runs = long_runs(shingles, 5, length)
        assert len(runs) == 361 - length and runs[100] == runs[300] and len(set(runs.tolist())) == len(runs) - (61 - length)
    wanted = np.arange(20, 260)
    keys, begins = paired_minima(shingles, 46, wanted)
    expected = []
    for k in range(len(FACTORS) - 1):
        pairs = [tuple(int((shingles[w: w + 46] * f).min()) for f in FACTORS[k: k + 2]) for w in wanted]
        expected += [(pair, w) for i, (pair, w) in enumerate(zip(pairs, wanted.tolist())) if i == 0 or pair != pairs[i - 1]]
    assert begins.tolist() == [w for _, w in expected]
    assert len(set(keys.tolist())) == len({pair for pair, _ in expected})


def test_packed_shingles_take_six_bytes():
    shingles = np.random.default_rng(6).integers(0, 2 ** 64, 90, np.uint64)
    data = packed(shingles)[10:70].tobytes()
    assert len(data) == 360 and (unpacked(data) == shingles[10:70] & np.uint64(2 ** 48 - 1)).all()
    assert len(unpacked(b"")) == 0


def test_packing_places_every_token(spark):
    docs = documents(spark, [(i, prose(i, 3 + i * 7 % 200), "en", "a") for i in range(120)] + ODD)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = pack(token_pieces(docs, tokenizer, capacity=256), capacity=256).toPandas()
    assert (got["length"] * 4 == got["ids"].map(len)).all() and got["length"].between(1, 256).all()
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum().tolist()[:-1]] and one["length"].sum() <= 256
    from tokenizers import Tokenizer
    own = got[got["doc_id"] == 100].sort_values("piece")
    ids = Tokenizer.from_file(tokenizer).encode(prose(100, 3 + 700 % 200), add_special_tokens=False).ids + [1]
    assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids and own["start"].tolist() == [256 * k for k in range(len(own))]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: f"2024-01-{day:02d} {hour:02d}:00:00"
    rows = [("r1", "response", "http://A.com/x/?utm_source=f#top", at(1, 1), 200, {"ETag": "1", "Content-Length": "9", "Server": "s"}),
            ("r2", "response", "https://a.com/x", at(3, 5), 200, {"etag": "2"}), ("r3", "response", "https://a.com/x", at(4, 5), 404, {}),
            ("v0", "revisit", "https://a.com/x", at(1, 0), 304, {"ETag": "1"}),
            ("v1", "revisit", "https://a.com:443/x", at(2, 9), 304, {"ETag": "W/1", "content-length": "0", "Server": "t"}),
            ("v2", "revisit", "https://a.com/x", at(5, 0), 304, {"ETag": "1"}), ("v3", "revisit", None, None, 304, None)]
    frame = spark.createDataFrame(rows, "record_id string, record_type string, url string, t string, status int, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(frame.withColumn("captured_at", F.to_timestamp("t"))).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in got.items()} == {
        "v0": ("missing", None), "v1": ("resolved", "r1"), "v2": ("changed", "r2"), "v3": ("missing", None)}
    assert got["v1"].headers == {"etag": "W/1", "content-length": "9", "server": "t"}


def test_repeated_passages_are_cut_once(spark):
    passage, copy = prose("p", 60), prose("c", 200)
    near = " ".join("new" if k == 30 else w for k, w in enumerate(prose("n", 120).split()))
    rows = [(1, f"{prose(1, 80)} {passage} {prose(2, 30)}", "en", "a"), (2, f"{prose(3, 70)}\n{passage.upper()}\n{prose(4, 90)}", "en", "a"),
            (3, copy, "en", "a"), (4, copy, "en", "b"), (5, prose("n", 120), "en", "a"), (6, near, "en", "a"),
            (7, prose(7, 300), "en", "a"), (8, " ".join(passage.split()[:40]), "en", "a")] + [(20 + (i or 9), t, a, s) for i, t, a, s in ODD]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.source_id): (r.begin, r.end) for r in repeated_passages(docs).collect()}
    assert found.keys() == {(2, 1), (4, 3), (6, 5)} and found[2, 1] == (70, 130) and found[4, 3] == (0, 200)
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left[2].split() == (prose(3, 70) + " " + prose(4, 90)).split() and 4 not in left
    assert all(left[i] == t for i, t, _, _ in rows if i in (1, 3, 5, 7, 8))


def test_passages_made_of_common_phrases(spark):
    rows = []
    for p in range(12):
        words = prose(f"p{p}", 54).split()
        phrases = [" ".join(words[k: k + 34]) for k in (0, 10, 20)]
        for part in (*phrases, " ".join(words), *phrases, " ".join(words)):
            i = len(rows)
            rows.append((i, f"{prose(i, 60)} {part} {prose(f'after {i}', 60)}", "en", "a"))
    found = {(r.doc_id, r.source_id): (r.begin, r.end) for r in repeated_passages(documents(spark, rows)).collect()}
    assert found == {(8 * p + 7, 8 * p + 3): (60, 114) for p in range(12)}


def test_changed_passages_made_of_common_phrases(spark):
    rows = []
    for p in range(40):
        words = prose(f"q{p}", 60).split()
        changed = [*words[:25 + p % 10], "new", *words[26 + p % 10:]]
        phrases = [" ".join(w[k: k + 34]) for k in (0, 13, 26) for w in (words, changed)]
        for part in (*phrases, " ".join(words), *phrases, " ".join(changed)):
            i = len(rows)
            rows.append((i, f"{prose(i, 60)} {part} {prose(f'after {i}', 60)}", "en", "a"))
    found = {(r.doc_id, r.source_id) for r in repeated_passages(documents(spark, rows)).collect()}
    assert found == {(14 * p + 13, 14 * p + 6) for p in range(40)}


def test_passages_with_a_changed_word(spark):
    rows = []
    for k in range(60):
        words = prose(f"e{k}", 60).split()
        edited = [*words[:k], "new", *words[k + 1:]]
        rows += [(2 * k + i, f"{prose(f'a{k}{i}', 70)} {' '.join(w)} {prose(f'b{k}{i}', 70)}", "en", "a") for i, w in enumerate((words, edited))]
    found = {(r.doc_id, r.source_id) for r in repeated_passages(documents(spark, rows)).collect()}
    assert found == {(2 * k + 1, 2 * k) for k in range(60)}


def test_matching_stretches_against_brute_force():
    draw, least, percent = np.random.default_rng(3), 46, 80
    edits = [{k} for k in range(60)] + [set(draw.integers(0, 140, n).tolist()) for n in range(2, 14) for _ in range(12)]
    for changed in edits:
        n = 60 if len(changed) == 1 else 140
        common = np.array([not changed & set(range(k, k + 5)) for k in range(n - 4)])
        a = np.where(common, 0, 1000) + np.arange(n - 4)
        count = np.concatenate(([0], np.cumsum(common)))
        met = lambda s, e: e - s >= least and 100 * (count[e] - count[s]) >= percent * (e - s)
        found = matching_stretches(a, np.arange(1000), least, percent)
        assert all(met(s, e) for s, e in found)
        for s in range(len(a)):
            for e in range(s + least, len(a) + 1):
                assert not met(s, e) or any(
                    not common[s: max(s, x)].any() and not common[min(e, y): e].any() for x, y in found)
        assert len(changed) > 1 or found


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ("<head><title>t</title></head><nav>menu</nav><article class=post><h1>A&amp;B</h1><p>one\n <b>two</b><br>three<p>four"
              "<div class='ad'>buy<div>now</div></div><script>var a='</p>'</script></article><div>cookie text</div><footer>f</footer>")
    notice = "we keep your visit data for thirty days unless you ask us not to"
    rows = [(0, "http://h.com/0", marked), (1, None, None), (2, "x", "")] + [
        (k, f"http://g.com/{k}", f"<body><div>{prose(k, 30)}</div><div>{notice}</div>") for k in range(3, 9)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A&B\none two three\nfour" and got[1] == got[2] == ""
    assert all(got[k] == prose(k, 30) for k in range(3, 9))


def test_boilerplate_inside_of_articles(spark):
    notice, passage, work = (prose(k, 12) for k in (900, 901, 902))
    page = lambda k, body: (k, f"http://h.com/{k}", f"<article>{body}</article><footer>{passage}</footer>")
    rows = [page(k, f"<p>{prose(k, 30)}</p><div class='share-this-story'>{notice}</div><p>{passage}</p>") for k in range(8)]
    rows += [page(k, f"<p>{prose(99, 60)}</p><section id=related-studies>{work}</section>") for k in range(8, 14)]  # copies of one article
    rows += [(20, "http://other.com", f"<article><p class='share-this-story'>{notice}</p></article>")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"{prose(k, 30)}\n{passage}" for k in range(8))
    assert all(got[k] == f"{prose(99, 60)}\n{work}" for k in range(8, 14)) and got[20] == notice


def test_texts_of_marked_pages_are_not_stored(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file://"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    rows = [(k, "http://h.com", f"<article>{prose(k, 400)}</article>") for k in range(200)]
    before = stored()
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert stored() - before < 20_000
    assert {r.page_id: r.text for r in got.collect()} == {k: prose(k, 400) for k in range(200)}


def test_rare_boilerplate_of_a_large_host(spark):
    notice = "we keep your visit data for thirty days unless you ask us not to"
    rows = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.com/"), "id").alias("url"), F.concat(
        F.lit("<div>own"), "id", F.lit("</div>"), F.when(F.col("id") % 5000 == 7, F.lit(f"<div>{notice}</div>")).otherwise("")).alias("html"))
    assert pages.main_text(rows).where(F.col("text") != F.concat(F.lit("own"), "page_id")).count() == 0


@pytest.mark.parametrize("source", [
    "<p class='notice'>ad<p>one<article>two</article>", "<ul><li class=share>ad</ul><article><p>two</article>",
    "<article><ul><li class=share>ad<ul><li>ad</ul><li>two</ul></article>", "<article><table><tr><td class=ad>ad<p>ad<td>two</table></article>",
    "<form id=page><div>menu</div><article>two</article></form>", "<body><form><div>two</div></form>",
    "<main><div class='content has-sidebar'><aside><article>ad</article></aside><article>two</article></div></main>",
    "<div class='has-sidebar'><main>two<div class=ad>ad</div></main></div>", "<article>two</article><div class=related><article>ad</article></div>",
    "<article><p class=ad>ad<div>two</div></article>", "<article class='widget'>two</article>"])
def test_main_text_is_found_around_skipped_elements(source):
    assert pages.blocks(source) == (["two"], "<article" in source or "<main" in source)


@pytest.mark.parametrize("source, text", [
    ("<article><p class='share-price'>Stock rose</p></article>", "Stock rose"), ("<article><section id=related-work>Others</section></article>", "Others"),
    ("<article><header><nav>menu</nav><h1>Headline</h1></header><p>one</article>", "Headline|one"),
    ("<header>site</header><article><div class='post-header'><h1>Headline</h1></div></article>", "Headline"),
    ("<article><p title=it's>one</p><p data-id='share' title='a > b'>two</p></article>", "one|two"),
    ("<article>one<div class='share-buttons x'>ad</div><ul id=comments_list>ad</ul><div class='ad-slot-3'>ad</div></article>", "one")])
def test_article_text_with_telling_words_in_its_markup(source, text):
    assert pages.blocks(source)[0] == text.split("|")


def test_languages_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    rate = docs.where(held_out).agg(F.avg((predicted_language(model, F.col("text"))["lang"] == F.col("lang")).cast("int"))).first()[0]
    assert rate > 0.97
    odd = documents(spark, ODD).withColumn("p", predicted_language(model, F.col("text")))
    assert [r.p.lang == "und" for r in odd.collect()] == [True, True, True, False, False, False, False, True]
    both = " ".join(r.text for r in docs.where("lang = 'en'").limit(1).collect() + docs.where("lang = 'de'").limit(1).collect())
    shares, _ = model.shares([both])
    assert (shares > 0.02).sum() == 2
    assert in_known_language(docs.where("text is null")).count() == 0


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_texts_in_other_languages_go(spark, unknown):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("length(text) > 200")
    known = docs.where(F.col("lang") != unknown)
    foreign = docs.where(F.col("lang") == unknown).withColumn("lang", F.lit(None).cast("string"))
    russian = docs.limit(1).withColumns({"lang": F.lit(None).cast("string"), "text": F.lit("Съешь ещё этих мягких французских булок, да выпей чаю. " * 5)})
    left = in_known_language(known.union(foreign).union(russian)).select("doc_id", "lang", "text").toPandas()
    ids = {r.doc_id for r in foreign.select("doc_id").collect()}
    assert left["doc_id"].isin(ids).sum() <= 0.02 * len(ids) and not left["text"].str.startswith("Съешь").any()
    assert (~left["doc_id"].isin(ids)).sum() >= 0.99 * known.count()


def test_languages_are_predicted_once(spark, capsys):
    in_known_language(documents(spark, ODD)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_first_stage_of_the_corpus_is_written_while_batches_are_small(spark, capsys):
    known = corpus_pipeline.known_language(spark, documents(spark, ODD), "")
    known.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out


def test_every_text_gets_a_learned_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = [(1, "ok", None, None), (2, "Съешь ещё этих мягких булок", None, None), (3, "漢字 " * 50, None, None), (4, "12 !", None, None)]
    got = documents(spark, texts).select("doc_id", predicted_language(train(docs, other=False), F.col("text")).alias("p")).collect()
    assert [r.p.lang in ("de", "en", "es", "fr") and 0 < r.p.score <= 1 for r in got] == [True] * 3 + [False] and got[3].p.lang == "und"


def test_a_text_in_six_languages(spark):
    words = {lang: [f"{lang * 2}{a}{lang}{b}" for a in "aeiou" for b in "aeiou"] for lang in "bdfgkm"}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=300))
    model = train(documents(spark, [(i, text(lang, i), lang, "a") for i, lang in enumerate("bdfgkm" * 5)]))
    shares, _ = model.shares([" ".join(text(lang, 99) for lang in "bdfgkm")])
    assert (shares[0] > 0.1).sum() == 6


def test_rare_languages_are_learned(spark):
    rows = [(i, prose(i, 20), "rare" if i < 20 else "common", "a") for i in range(3000)]
    assert train(documents(spark, rows), most=40).languages == ["common", "rare", "und"]


def test_text_statistics_and_outliers(spark):
    rows = [(i, prose(i, 150), "en", "a") for i in range(80)] + [(100, " | ".join(prose(1, 150).split()), "en", "a"),
            (101, "\n".join(["same old line"] * 40), "en", "a"), (102, prose(5, 20), None, None)] + [(200 + (i or 9), t, a, s) for i, t, a, s in ODD]
    got = robust_outliers(documents(spark, rows)).toPandas().drop_duplicates().set_index("doc_id")
    assert got.loc[range(80), "kept"].all() and not got.loc[[100, 101, 102, 201], "kept"].any()
    assert not got.loc[100, "base_failed"] and got.loc[101, "base_failed"] and got.loc[100, "n_symbols"] == 149
    assert got.loc[101, ["n_words", "word_chars", "n_dup_lines", "n_repeat_words"]].tolist() == [120, 440, 39, 120]


def test_an_outlier_in_any_statistic_is_rejected(spark):
    rows = [(i, prose(i, 150), "en", "a") for i in range(80)]
    words = prose("o", 150).split()
    planted = {"word_length": " ".join(w * 2 for w in words), "symbols": " ".join([*words[:-15], *"|" * 15]),
               "dup_lines": "\n".join([*words[:10], " ".join(words[10:140]), *words[:10]]),
               "repeats": " ".join([*words[:120], *words[:30]])}
    rows += [(100 + i, text, "en", "a") for i, text in enumerate(planted.values())] + [(200 + i, prose(i, 150), "en", "few") for i in range(4)]
    got = robust_outliers(documents(spark, rows)).toPandas().set_index("doc_id")
    assert not got["base_failed"].any() and got.index[~got["kept"]].sort_values().tolist() == [100, 101, 102, 103]


def shingle_sets(rows, width):
    out = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out[i] = {tuple(words[k: k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    return out


@pytest.mark.parametrize("options", [{}, {"width": 4, "percent": 85}])
def test_near_copies_match_brute_force(spark, options):
    width, percent = options.get("width", 5), options.get("percent", 80)
    draw, rows = random.Random(5), [(i, t, a, s) for i, t, a, s in ODD if i not in (None, 5)]
    for base in range(25):
        words = prose(f"b{base}", draw.choice([3, 5, 9, 30, 200, 600])).split()
        for _ in range(8):
            changed = ["edit" + str(draw.random()) if draw.random() < draw.choice([0, 0.01, 0.03, 0.08]) else w for w in words]
            rows.append((10 + len(rows), " ".join(changed[: draw.choice([None, -1, -8])]), "en", "a"))
    sets = shingle_sets(rows, width)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = documents(spark, rows)
    got = near_copies(docs, **options).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}
    kept = without_near_copies(docs, **options)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if root(i) == i) and kept.columns == docs.columns


@pytest.mark.parametrize("percent", [75, 85, 95])
def test_linking_sets_share_a_rare_shingle(percent):
    draw = np.random.default_rng(2)
    levels = draw.integers(0, 5, 64).astype(np.uint8)
    for n in [*range(1, 40), 100, 777, 3000]:
        a = np.unique(draw.integers(0, 2 ** 63, n).astype(np.uint64))
        smaller = a[(100 - percent) * n // 100:]
        k = (100 - percent) * n // (100 + percent)
        other = np.sort(np.append(a[k:], draw.integers(0, 2 ** 63, k).astype(np.uint64)))
        for b in (smaller, other):
            assert np.isin(rarest(a, levels, percent), rarest(b, levels, percent)).any()


def test_empty_tables(spark):
    none = documents(spark, [(1, "a", "en", "a")]).where("doc_id > 1")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (mix_sources(none), near_copies(none), repeated_passages(none), robust_outliers(none), pack(token_pieces(none, tokenizer)),
                   in_known_language(none), without_near_copies(none), without_repeated_passages(none), mixed_documents(none)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, values array<long>")
    assert retrieval.top_products(vectors, F.col("vec_id") % 100 == 0).count() == 0
