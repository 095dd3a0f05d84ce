"""Document operators against brute-force versions on small made-up rows, odd rows included."""

import collections
import hashlib
import os
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barhouse import session
from barhouse.llm import bpe_codec, html_text, jaccard_join, queries, source_mix, substring_dedup, token_store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def made_up(spark):
    """Random words with copies, near copies, a shared passage, a long text, repeated rows and nulls."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choice(vocabulary, n))

    shared, base = text(50), text(200)
    near = [" ".join(np.where(rng.random(200) < 0.008, "changed", base.split())) for _ in range(30)]
    texts = [text(int(n)) for n in rng.integers(1, 300, 40)] + [f"{text(20)}\n{shared}  {text(9)}" for _ in range(10)]
    texts += [base] * 5 + near + ["the " * 300, text(20000), "", None, "one", "one", "two words", " \t\n", "a b c"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, base, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeats_are_cut_as_by_counting_all_windows(made_up):
    rows = made_up.collect()
    counts = collections.Counter(tuple(w[i : i + 35]) for w in (words(r.text) for r in rows) for i in range(len(w) - 34))
    expected = collections.Counter()
    for row in rows:
        own = words(row.text)
        gone = {i + j for i in range(len(own) - 34) if counts[tuple(own[i : i + 35])] > 1 for j in range(35)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        expected[row.doc_id, len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()] += 1
    assert collections.Counter(map(tuple, substring_dedup.remove_repeats(made_up).collect())) == expected


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_groups_are_those_of_all_pairs(made_up, size, percent):
    rows = made_up.collect()
    fold = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = []
    for row in rows:
        own = [w.translate(fold) for w in words(row.text)]
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[i] if r == root[j] else r for r in root]
    least = collections.defaultdict(list)
    for row, r in zip(rows, root):
        least[r] += [row.doc_id] if row.doc_id is not None else []
    expected = collections.Counter((x.doc_id, len(s), min(least[r], default=None)) for x, s, r in zip(rows, sets, root))
    found = jaccard_join.similar_groups(made_up, words=size, percent=percent).drop("group")
    assert collections.Counter(map(tuple, found.collect())) == expected
    kept = jaccard_join.one_of_each_group(made_up, words=size, percent=percent)
    assert kept.columns == made_up.columns
    filled = {r for r, s in zip(root, sets) if s}
    assert kept.where("text is not null and trim(text) != '' and doc_id is not null").count() == len(filled) + 1


def test_mix_meets_every_target(made_up):
    rows = source_mix.mix_sources(made_up).toPandas()
    assert sorted(rows["size"]) == sorted(len(words(r.text)) for r in made_up.collect())
    assert (rows.taken <= 2 * rows["size"]).all()
    sources = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(sources.taken - sources.target) <= 1).all()
    assert abs(sources.target.sum() - 1.5 * rows["size"].sum()) < 1
    again = source_mix.mix_sources(made_up.repartition(7)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert rows[order].sort_values(order).values.tolist().__repr__() == again[order].sort_values(order).values.tolist().__repr__()


def test_mixed_documents_keep_every_row(made_up):
    mixed = source_mix.mixed_documents(made_up)
    assert mixed.columns == made_up.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in made_up.collect()}


def test_byte_bpe_matches_the_library_on_whole_texts(made_up):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = bpe_codec.load_encoding(ranks)
    for row in bpe_codec.encode_documents(made_up.where("doc_id is not null"), ranks).collect():
        assert len(row.ids) == row.n_tokens
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in made_up.collect()}
    for row in bpe_codec.encode_documents(made_up.where("doc_id is not null"), ranks).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id]) and row.decoded.decode() == texts[row.doc_id]


def test_token_store_round_trip(spark, made_up):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = token_store.token_path(spark, "store-test")
    path = f"{path}-{os.getpid()}"
    token_store.write_tokens(made_up, path, file, end_id=2)
    tokenizer = Tokenizer.from_file(file)
    ids = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in made_up.collect()]
    stored = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert sorted(map(repr, ids)) == sorted(repr((r.doc_id, r.ids)) for r in stored)
    assert [r.start for r in stored] == [0, *np.cumsum([r.n_tokens for r in stored])[:-1].tolist()]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in stored)
    assert token_store.read_document(spark, path, 7) == [dict(ids)[7]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two  three</article><footer>f</footer>", "A & B\n\none two three"),
        ("<article><p>x</p><div class='ad'>buy</div><section id=comments><p>nice!</p></section></article>", "x"),
        ("<body><ul><li><a>menu</a></ul><h1>T</h1><p>" + "word " * 40 + "</p><p>End.</p><form>mail</form><p>(c)</p>", "T\n\n" + "word " * 39 + "word\n\nEnd."),
        ("<script>var t='<p>no</p>'</script>a < b", "a < b"),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_article_marks_do_not_hide_the_story():
    story, teaser = "word " * 60 + "end", "<article><p>A short teaser.</p></article>"
    page = f"<div><div><p>{story}</p><p>{story}</p></div>{teaser}{teaser}</div>"
    assert html_text.main_text(page) == f"{story}\n\n{story}"
    assert html_text.main_text(f"<main><article>{story}</article><article>{story}</article></main>") == f"{story}\n\n{story}"


STORY = "<p>" + "word " * 60 + "end</p>"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (f'<div class="page has-sidebar">{STORY}</div>', 1),
        (f'<div class="no-header">{STORY}{STORY}</div><div class="ad-slot"><p>{"buy " * 40}</p></div>', 2),
        (f'<div class="widget">{STORY}{STORY}<div class="ad">buy</div></div>', 2),
        (f'<article>{STORY}<p class="share-price">Up</p><h2 id="related-work">Others</h2>{STORY}</article>', 4),
        (f'<article>{STORY}<section id="search-for-a-cure"><p>None yet.</p></section></article>', 2),
        (f"<main><article>{STORY * 5}</article><article><p>A short second one.</p></article></main>", 6),
        (f'<div class="ad"><p>{"buy " * 40}</p></div><article><p>Short.</p></article>', 1),
        (f'<div>{STORY}</div><div class="comments">{"<p>I buy that.</p>" * 40}</div>', 1),
    ],
)
def test_names_of_elements_do_not_hide_the_story(page, blocks):
    text = html_text.main_text(page)
    assert len(text.split("\n\n")) == blocks
    assert "buy" not in text


@pytest.mark.parametrize(
    "part", ["<a ", '<a b>">"c', "</script ", '<aaaa"', "<!--", "<", "<i>x</b>", "<b><div>", "<p>word</p><div>" + "x" * 90 + "</div>"]
)
def test_broken_markup_takes_linear_time(part):
    started = time.process_time()
    html_text.main_text(part * (500_000 // len(part)) + ">")
    assert time.process_time() - started < 5


def test_odd_tables_of_pages(spark):
    schema = "page_id long, url string, html string, text string, id int"
    rows = [(1, "u", STORY, "own", 7), (1, "u", STORY, "own", 7), (None, None, None, None, None), (2, "v", "", "", 0)]
    found = html_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 303), (1, 303), (2, 0)]
    assert html_text.extract_pages(spark.createDataFrame([], schema)).collect() == []


def test_short_blocks_do_not_split_an_article():
    blocks = ["a" * 300, "one", "two", "three", "b" * 1000]
    page = "".join(f"<p>{b}</p>" for b in blocks)
    assert html_text.main_text(page) == "\n\n".join(blocks)
    assert html_text.main_text(page.replace("<p>one", "<div class=ad>buy</div><p>one")) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "job", [queries.remove_repeated_passages, queries.near_copy_groups, queries.weighted_source_mix, queries.stored_token_ids, queries.byte_bpe_round_trip]
)
def test_empty_tables(spark, tmp_path, job):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_common_passages_bring_no_documents_together(spark):
    """Made-up texts of their own words around one long passage that all of them hold."""
    passage = " ".join(f"licence{i}" for i in range(100))
    texts = spark.createDataFrame([(f"{passage} " + " ".join(f"own{n}x{i}" for i in range(60)),) for n in range(200)], "text string")
    levels = jaccard_join._frequency_levels(texts, 5)
    assert len(levels) == 1 << jaccard_join._COUNTER_BITS
    found = collections.Counter()
    for (text,) in texts.collect():
        (tokens,) = jaccard_join.shingle_sets(pa.array([text]), 5)
        found.update(jaccard_join._keys(tokens, 80, levels).tolist())
    assert max(found.values()) == 1


def test_sets_that_share_many_keys_meet_once(spark, monkeypatch):
    """A made-up chain of texts: neighbours share half their words, and all are one group."""
    plans, write = [], session.materialize

    def watched(rows, name):
        if name.endswith("/pairs"):
            plans.append((rows._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0], rows.collect()))
        return write(rows, name)

    monkeypatch.setattr(session, "materialize", watched)
    texts = [(i, " ".join(f"w{n}" for n in range(10 * i, 10 * i + 20))) for i in range(12)]
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=1, percent=30)
    assert {row.component_id for row in found.collect()} == {0}
    [(above_join, pairs)] = plans
    assert "Aggregate" not in above_join
    assert len(pairs) == len(set(pairs))


def test_sketches_of_many_texts_need_little_memory():
    texts = pa.array([f"text {i} of a few words" for i in range(8000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(8000), pa.int64()), texts], ["node", "text"])
    tracemalloc.start()
    rows = sum(made.num_rows for made in jaccard_join._sets(iter([batch]), 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8000 and peak < 20_000_000


def test_only_similar_sketches_need_full_sets(spark, monkeypatch):
    """Made-up texts with a long passage in common, yet not similar enough, are told apart by their sketches alone."""
    rng = np.random.default_rng(7)
    passage = [f"p{i}" for i in range(104)]
    texts = [(n, " ".join([*(f"w{x}" for x in rng.integers(0, 10**6, 20)), *passage])) for n in range(20)]
    made = []
    monkeypatch.setattr(session, "materialize", lambda df, name, save=session.materialize: made.append(df.columns) or save(df, name))
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("component_id != doc_id").isEmpty()
    assert made and not any("tokens" in columns for columns in made)
