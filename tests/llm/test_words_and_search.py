"""Token counts, spelling variants and ranked search against brute-force versions, odd rows included."""

import collections
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from barhouse.llm import ranked_search, spelling_variants, token_counts

DOCUMENTS = "doc_id long, text string, n bigint, id string, word string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves, and a repeated row."""
    rows = [(i, text, None, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCUMENTS)


# Text made up for the test: special strings, contractions, white space, scripts and characters of recent Unicode versions.
PIECES = ["<|endoftext|>", "<|endof", " ", "  ", "\n", "\t", "'s", "'ll", "a", "é", "日本", "֋", "\U0002ebf0", "٣", "½", "!",
          "\x85", "　", "\x1c", "\U00011de0", "😀", "word", " the", "\x00", " unlikelyhood"]


def test_token_counts_equal_the_tokenizer(spark, tokenizer_file):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    texts += [None, "", "a" * 200_000, " " * 300_000, "ab cd " * 400_000]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sizes = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    expected = [(i, len((t or "").encode()), n, n > 1024) for (i, t), n in zip(enumerate(texts), sizes)]
    result = token_counts.count_tokens(table(spark, texts), tokenizer_file, limit=1024)
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, result.collect())) == sorted([*expected, expected[0]])


def test_words_counted_as_one_token_are_one_token(tokenizer_file):
    counter, tokenizer = token_counts.TokenCounter(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    assert len(counter.single) > 40_000
    model = tokenizer.model
    letters = str.maketrans({byte: letter for byte, letter in counter.letters.items()})
    assert all(len(model.tokenize(word.encode().decode("latin-1").translate(letters))) == 1 for word in counter.single)


def test_token_counts_of_no_documents(spark, tokenizer_file):
    assert token_counts.count_tokens(table(spark, ["x"]).limit(0), tokenizer_file, limit=1).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def spellings(counts, ratio):
    """(word, form, root, n, n_near, form_n) by comparing all words with each other."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


@pytest.mark.parametrize("least", [2, 7])
def test_spelling_groups_equal_all_comparisons(spark, monkeypatch, least):
    monkeypatch.setattr(spelling_variants, "_QUERIES", 50)
    rng = random.Random(least)
    words = {"".join(rng.choices("abÿ", k=rng.randint(least - 1, least + 3))) for _ in range(400)}
    words |= {"a" * (least + i) for i in range(5)} | {"b" + "a" * least, "a" * least + "b", "é" * 3000, "é" * 2999 + "e"}
    counts = {word: rng.choice([1, 2, 3, 25, 40, 300, 4000]) for word in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int")
    rows = rows.selectExpr("word", "explode(sequence(1, n)) as n", "'x' as near")
    result = spelling_variants.group_spellings(rows, min_letters=least, min_count=2, ratio=10).collect()
    kept = {word: n for word, n in counts.items() if len(word) >= least and n >= 2}
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in result) == spellings(kept, 10)


def test_letter_runs_are_whole_words(spark):
    texts = ["Straßen-Überblick, ÉCOLE9abcdefghĀABCDEFG×abc", None, "", "short"]
    found = [r.word for r in spelling_variants.letter_runs(table(spark, texts).where("doc_id > 0 or n is null").distinct()).collect()]
    assert sorted(found) == sorted(["straßen", "Überblick", "abcdefgh", "abcdefg×abc"])


def test_no_words_give_no_groups(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants.group_spellings(empty).collect() == []
    with pytest.raises(ValueError):
        spelling_variants.group_spellings(empty, ratio=1)


def ranking(documents, items, best):
    """(item, rank, document, score) by scoring every document for every item."""

    def terms(text):
        fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))

    counted = [(key, collections.Counter(terms(text))) for key, text in documents]
    count, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = collections.Counter(term for _, c in counted for term in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    for item, own in wanted.items():
        scores = []
        for key, c in counted:
            measure = 10 + 90 * sum(c.values()) * count // (length or 1)
            weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) for t in own if c[t]}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * measure)) for t, w in weights.items()), key))
        yield from ((item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:best]) if score < 0)


@pytest.mark.parametrize("together", [20_000, 30])
def test_best_documents_are_those_of_all_scores(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "_TERMS_TOGETHER", together)
    monkeypatch.setattr(ranked_search, "_MATRIX_CELLS", 9000)
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["É9", "naïve", "　", "The"]

    def text(n):
        return rng.choice(" -\n").join(rng.choices(vocabulary, k=n))

    texts = [text(rng.randint(1, 60)) for _ in range(700)] + [text(9)] * 40 + [None, "", "-- !", text(30_000), "THE the"]
    items = [(i, text(rng.randint(1, 25))) for i in range(40)] + [(40, None), (41, "?"), (42, "unheardof"), (3, "the"), (3, "the")]
    documents = table(spark, texts)
    queries = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id int, text string, score int, rank int")
    result = ranked_search.best_documents(documents, queries, best=7)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted(map(tuple, result.collect())) == sorted(ranking(rows, items, 7))


def test_search_in_or_for_nothing(spark):
    documents, items = table(spark, ["a b"]), spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert ranked_search.best_documents(documents.limit(0), items).collect() == []
    assert ranked_search.best_documents(documents, items.limit(0)).collect() == []
