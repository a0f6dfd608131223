"""Document operators against brute force on small rows. All texts here are made up for the tests."""

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adloom.llm import near_dups
from adloom.llm.language_id import identify_languages, train_trigram_model
from adloom.llm.line_dedup import drop_site_lines, page_text
from adloom.llm.mixing import mix_sources, source_quotas
from adloom.llm.near_dups import near_duplicates
from adloom.llm.passage_dedup import remove_repeated_passages
from adloom.llm.quality import grade_texts, train_grades
from adloom.llm.queries import declared_markup_language
from adloom.llm.sentence_pieces import decode_pieces, encode_pieces
from adloom.llm.token_counts import PrefixCounter, count_prefix_tokens, longest_prefix, prefix_counts
from adloom.operators.key_filter import with_likely_partner

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# The last columns share names with columns that the operators use inside.
SCHEMA = "doc_id long, text string, source string, lang string, node long, id string, size int, block int, n int"


def make_text(seed: int, words: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, words))


def rows():
    base, other = make_text(1, 120), make_text(2, 90)
    edited = base.replace(base.split()[60], "changed", 1)
    texts = [base, base.upper(), edited, base + " tail words here", other, other + "\n" + base, None, "", " \t\n", "one two", "one two", "One\x0btwo",
             make_text(3, 9000), " ".join(["again"] * 80), "naïve 日本語 🙂  text", f"{other}\x1cend", make_text(4, 35), make_text(4, 35), make_text(5, 34), make_text(5, 34)]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "en", i, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return [*out, out[4], (None, base, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def same(got, want):
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_pairwise_comparison(docs, none):
    data = [(r[0], WORDS.findall(fold(r[1]))) for r in rows()]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in data]
    group = list(range(len(data)))
    for a, b in itertools.combinations(range(len(data)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((data[i][0] for i in range(len(data)) if group[i] == g and data[i][0] is not None), default=None) for g in group}
    same(near_duplicates(docs).collect(), [(d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(data, sets, group, strict=True)])
    assert near_duplicates(none).count() == 0


def test_near_duplicates_move_only_texts_that_may_be_alike(spark, monkeypatch):
    moved = []

    def watched(*args):
        found = with_likely_partner(*args)
        moved.append(found.count())
        return found

    monkeypatch.setattr(near_dups, "with_likely_partner", watched)
    texts = [make_text(seed, 30) for seed in range(200)]
    frame = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    assert near_duplicates(frame).where("not kept").count() == 1
    assert 2 <= moved[0] < 20


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_repeated_passages_match_a_count_of_all_windows(docs, none, block_bytes):
    data = [(r[0], WORDS.findall(r[1] or "")) for r in rows()]
    times = Counter(tuple(w[i:i + 35]) for _, w in data for i in range(len(w) - 34))
    want = []
    for doc, w in data:
        gone = {i + k for i in range(len(w) - 34) if times[tuple(w[i:i + 35])] > 1 for k in range(35)}
        want.append((doc, len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest()))
    found = remove_repeated_passages(docs, block_bytes=block_bytes).collect()
    same([(r.doc_id, r.n_words, sum(f["length"] for f in r.factors), hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in found], want)
    assert remove_repeated_passages(none).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, docs, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, None).otherwise(
        F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), F.repeat(F.lit("word "), (F.col("id") % 400 + 1).cast("int")).alias("text"))
    mix = mix_sources(many, shard_words=100_000).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    # The same targets by repeated sharing.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, open_ = {}, set(order)
    while True:
        level = (1.5 * sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            break
        want |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    want |= {s: weight[s] * level for s in open_}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] for s in want)
    same(mix, mix_sources(many.repartition(7), shard_words=100_000).collect())
    assert mix_sources(docs).count() == len(rows())
    assert mix_sources(none).count() == 0


def test_blocks_go_to_the_highest_quotient(spark):
    targets = {"a": 9000.0, "b": 5200.0, "c": 5200.0, "d": 1234.5, None: 2750.0, "e": 90.0, "f": 35.5, "g": 0.0}
    table = spark.createDataFrame([(s, 10_000, t) for s, t in targets.items()], "source string, source_size long, target double")
    found = {r.source: (r.block_words, r.blocks) for r in source_quotas(table, 100, few_blocks=1).collect()}
    want = {}
    for block, group in ((100, [s for s in targets if targets[s] >= 100]), (1, [s for s in targets if targets[s] < 100])):
        given = dict.fromkeys(sorted(group, key=lambda s: (s is None, s or "")), 0)
        for _ in range(round(sum(targets[s] for s in group) / block)):
            given[max(given, key=lambda s: targets[s] / (2 * given[s] + 1))] += 1
        want |= {s: (block, n) for s, n in given.items()}
    assert found == want


def test_mix_takes_whole_blocks(spark):
    """Short documents of one source: most are in blocks taken as often as one another, so the copies are whole numbers."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"), F.lit("five words are in here").alias("text"))
    mix = mix_sources(docs, shard_words=20_000).collect()
    assert sum(r.taken % 5 != 0 for r in mix) < 0.02 * len(mix)
    taken = Counter()
    for r in mix:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 512 for r in mix)


def test_mix_gives_rare_sources_their_words_in_any_number_of_shards(spark):
    source = F.when(F.col("id") == 0, "tiny").when(F.col("id") % 40 == 1, "rare").otherwise(F.concat(F.lit("s"), F.col("id") % 4))
    short = spark.range(8000).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("word "), 8).alias("text"))
    for shard_words in (100_000, 200):
        got = mix_sources(short, shard_words=shard_words).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert len(got) == 6
        assert all(abs(r.taken - r.target) <= 1 for r in got)


def test_site_lines_match_counts(spark, none):
    pages = [(i, "home\nline %d\nhome\n\n%s" % (i, "rare" if i < 2 else "x%d" % i), "big") for i in range(30)] + [
        (40, "home\nshort", "small"), (41, None, "small"), (42, "only", None), (43, "", None)]
    got = {r.doc_id: r for r in drop_site_lines(spark.createDataFrame(pages, "doc_id long, text string, source string").withColumn("n", F.lit(1))).collect()}
    assert got[0].text == "line 0\n\nrare" and got[0].lines_dropped == 2 and got[0].lines_before == 5
    assert got[40].text == "home\nshort" and got[41].text is None and got[42].text == "only" and got[43].text == ""
    assert len(got) == len(pages)
    assert drop_site_lines(none).count() == 0


def test_site_lines_on_one_page_in_twenty_go_and_ordinary_lines_stay(spark):
    def page(i, size):  # "menu" is on 7 % of the large site's pages and 12 % of the small one's, "Yes." on 4 % and 6 %
        menu, yes = (70, 40) if size == 1000 else (6, 3)
        return "\n".join([f"line {i}", *["menu"] * (i < menu), *["Yes."] * (i < yes)])

    pages = [(page(i, size), str(size)) for size in (1000, 50) for i in range(size)]
    left = drop_site_lines(spark.createDataFrame(pages, "text string, source string")).collect()
    lines = Counter((r.source, line) for r in left for line in r.text.split("\n"))
    assert [lines[s, line] for s in ("1000", "50") for line in ("menu", "Yes.")] == [0, 40, 0, 3]


@pytest.mark.parametrize("broadcast_lines", [0, 1 << 20])
def test_site_lines_equal_a_plain_count(spark, broadcast_lines):
    """One site holds most pages; rows repeat; one text is long; columns are named like those used inside."""
    draw = np.random.default_rng(8)
    data = []
    for i in range(400):
        lines = [f"line {x}" for x in (draw.zipf(1.3, 12) % 500)] + [""]
        data.append((i, "\n".join(lines), "hot" if i % 4 else [None, "", "a", "b"][i // 4 % 4], i, "r"))
    data += [data[1], data[4], (900, "\n".join(f"long {i}" for i in range(40_000)) + "\nline 1", "hot", 0, None), (901, None, "hot", 0, None)]
    pages, on = Counter(r[2] for r in data), Counter((r[2], line) for r in data for line in set((r[1] or "").split("\n")) if line)
    gone = {(site, line) for (site, line), n in on.items() if n > 1 and n > pages[site] / 15}
    want = []
    for i, text, site, part, row in data:
        lines = [] if text is None else text.split("\n")
        kept = [line for line in lines if (site, line) not in gone]
        want.append((i, site, part, row, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert gone
    table = spark.createDataFrame(data, "doc_id long, text string, _site string, part int, row string").repartition(3)
    same(drop_site_lines(table, "_site", large_sites=5, broadcast_lines=broadcast_lines).collect(), want)


def test_text_of_a_web_page(spark):
    html = ("<html lang=en><head><title>A</title><style>p{}</style><script>var t='</p>';</script></head><body>\n<nav><a href='/x'>Menu</a></nav>"
            "<!-- <p>no</p> --><p>Some <b>bold</b> words<br/>next</p><pre>x</pre></body></html>")
    found = spark.createDataFrame([(html,), ("plain",), ("",), (None,)], "html string").select(page_text(F.col("html"))).collect()
    assert [r[0] for r in found] == ["A\nMenu\nSome bold words\nnext\nx", "plain", "", None]


def test_token_counts_of_every_prefix_match_the_library(docs, none):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    found = count_prefix_tokens(docs, path).collect()
    same([(r.doc_id, r.n_bytes, r.n_tokens) for r in found], [(r[0], len((r[1] or "").encode()), tokens(r[1] or "")) for r in rows()])
    assert count_prefix_tokens(none, path).count() == 0
    texts = ["a <|endoftext|> b", "  two  'll\n's it's\t x", "日本語 🙂🙂 ok", "======== 12,345", "\n \n end  "]
    frame = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in count_prefix_tokens(frame, path).collect():
        text = texts[r.doc_id]
        counts = [tokens(text[:k]) for k in range(1, len(text) + 1)]
        assert prefix_counts(r.token_steps).tolist() == counts
        assert longest_prefix(r.token_steps, 3) == max((k for k, n in enumerate(counts, 1) if n <= 3), default=0)


def test_pieces_match_the_library_and_decode_to_the_text(docs, none):
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path)
    same([(r.doc_id, tuple(r.piece_ids)) for r in encoded.collect()], [(r[0], tuple(library.encode(r[1] or ""))) for r in rows()])
    same([(r.doc_id, r.text) for r in decode_pieces(encoded, path).collect()], [(r[0], r[1] or "") for r in rows()])
    same(encode_pieces(docs, path, decoded=True).select("doc_id", "text").collect(), [(r[0], r[1] or "") for r in rows()])
    assert decode_pieces(encode_pieces(none, path), path).count() == 0


def test_languages_of_held_out_texts(spark, sf_small, docs, none):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    languages, model = train_trigram_model(table.where("doc_id % 2 = 0"), "text", "lang")
    blank = F.lit(None).cast("string")
    # Nothing is declared here: the text and its host alone must tell.
    found = identify_languages(table.where("doc_id % 2 = 1"), languages, model, "doc_id", "text", F.col("source"), blank, blank)
    right = found.join(table.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97
    odd = identify_languages(docs, languages, model, "doc_id", "text", F.col("source"), blank, F.col("lang")).collect()
    assert len(odd) == len(rows())
    accepted = defaultdict(set)
    for r in odd:
        accepted[r.doc_id].add(r.accepted)
    assert accepted[7] == {False}
    assert identify_languages(none, languages, model, "doc_id", "text", F.col("source"), blank, F.col("lang")).count() == 0
    assert train_trigram_model(none, "text", "lang")[0] == ["und"]


def test_rare_languages_are_learned(spark):
    common = [(i, make_text(i, 20), "common") for i in range(3000)]
    rare = [(3000, "zeta omicron ypsilon kappa lambda", "rare")]
    languages, model = train_trigram_model(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"), "text", "lang", 20)
    assert languages == ["common", "rare"] and model.shape[1] == 2


def test_declared_language_is_found_after_long_comments(spark):
    pages = spark.createDataFrame([("<!-- " + "note " * 1000 + "--><html class='x' lang='fr'>",), ("<html><p>",)], "html string")
    assert [r[0] for r in pages.select(declared_markup_language(F.col("html"))).collect()] == ["fr", None]


def test_grades_of_held_out_texts(spark, docs, none):
    def rated(i):  # grade 0 holds a bad word, grade 1 shouts, grade 2 is plain
        words = make_text(i, 40).split()
        words[i % 40] = ("awful", "hey!!", "fine")[i % 3]
        return i, " ".join(words), i % 3

    table = spark.createDataFrame([rated(i) for i in range(900)], "doc_id long, text string, grade int")
    model = train_grades(table.where("doc_id < 600"))
    assert (np.diff(model.thresholds) > 0).all()
    found = grade_texts(table.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found]) > 0.95
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in found]) > 0.95
    assert all(r.tails[0] >= r.tails[1] for r in found)
    assert grade_texts(docs, model).count() == len(rows())
    assert grade_texts(none, model).count() == 0
    assert grade_texts(docs, train_grades(none.withColumn("grade", F.lit(1)))).count() == len(rows())


def test_tokens_of_every_short_string_with_rare_white_space():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ["".join(x) for size in range(1, 6) for x in itertools.product("\n \x1c\x1fa'\x85", repeat=size)]
    expected = {t: len(e.ids) for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True)}
    for text in texts:
        assert prefix_counts(counter.steps(text)).tolist() == [expected[text[:k]] for k in range(1, len(text) + 1)], ascii(text)


def test_rows_compared_grow_with_the_bucket(spark):
    # One bucket of 20,000 nodes that become one group but for three, and one small bucket.
    members = spark.range(20_000).selectExpr("id as node", "7L as bucket").union(spark.createDataFrame([(5, 8), (6, 8)], "node long, bucket long"))
    blocks = near_dups._blocks(members).cache()
    assert near_dups._first_units(blocks).count() < 3 * 20_000
    group = lambda apart: spark.range(1, 20_000 - apart).selectExpr("id as node", "0L as root")
    assert near_dups._units_apart(blocks, group(0)).count() == 0
    assert near_dups._units_apart(blocks, group(3)).count() < 2 * 20_000


def test_large_buckets_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_NODES", 3)
    base = make_text(9, 60).split()
    # Made-up chains: each text differs from the one before in a few words, some chains break off.
    texts, words = [], list(base)
    for i in range(60):
        words = list(words)
        words[-1 - i % 9 if i % 3 else i % 50] = f"new{i}"
        texts.append(" ".join(words if i % 20 else base[:55] + [f"x{i}"] * 5))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in near_duplicates(frame, percent=80).collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(texts)
