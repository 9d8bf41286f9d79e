"""Operators that judge or change one text at a time. All texts are made up for the tests."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from datasets import tables
from flightdeck.llm import compression, html, language, quality, tokens
from flightdeck.llm.words import shingles, word_hashes

ODD_TEXTS = [None, "", " \n\t", "...", "a", "é" * 9, "word " * 30_000, "\x1c\x00 b", "日本語"]
PROSE = "The quick brown fox, which nobody had seen before, jumped over the lazy dog and ran away into the wood. "


def applied(spark, column, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = spark.createDataFrame(rows, "n int, text string, score string").select("n", column.alias("out"))
    return [r.out for r in sorted(found.collect())]


def test_word_hashes():
    text = "a b\tc  a b c \x1cq a\0 a  é b "
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    hashes = word_hashes(text.encode())
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    runs = shingles(hashes, 3)
    assert runs[0] == runs[3] and len(set(runs.tolist())) == len(set(zip(words, words[1:], words[2:])))
    assert len(shingles(hashes[:2], 3)) == 1 and len(shingles(hashes[:0], 3)) == 0


def test_language_on_held_out_rows(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    model = language.fit_on(docs.where("doc_id % 3 <> 1"))
    found = docs.where("doc_id % 3 = 1").select("lang", language.detect(model, "text").alias("l")).collect()
    assert np.mean([r.lang == r.l.lang_pred for r in found]) > 0.98
    assert all(0 <= r.l.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    model = language.fit(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    found = applied(spark, language.detect(model, "text"), [*ODD_TEXTS, "the dog", "die Katze"])
    assert [r.lang_pred for r in found[:4]] == ["und"] * 4 and found[0].score == 0
    assert [r.lang_pred for r in found[-2:]] == ["en", "de"]
    empty = language.fit_on(spark.createDataFrame([], "text string, lang string"))
    assert applied(spark, language.detect(empty, "text"), ["the dog"])[0].lang_pred == "und"


def test_quality_against_labels(spark):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    verdicts = docs.select("doc_id", quality.judge(quality.fit_on(docs), "text").alias("q"))
    rows = verdicts.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.q.kept for r in rows if r.quality == 1]) > 0.97
    assert np.mean([r.q.kept for r in rows if r.quality == 0]) < 0.1


def test_label_model_weighs_labellers_by_their_estimated_accuracy():
    random = np.random.default_rng(5)
    bad = random.random(20_000) < 0.2
    # Made-up labellers: six that object to half of the bad texts, and one that objects at random.
    objects = [bad & (random.random(len(bad)) < 0.5) for _ in range(6)] + [random.random(len(bad)) < 0.1]
    patterns = ["".join("-" if o else "+" for o in row) for row in zip(*objects)]
    counts = Counter(patterns)
    good = quality.label_model(list(counts), list(counts.values()))
    assert good["++++++-"] > 0.5 and good["+++++++"] > 0.9
    assert good["--+++++"] < 0.1 and good["---++++"] < 0.01
    assert np.mean([(good[p] > 0.5) != b for p, b in zip(patterns, bad)]) > 0.97


def test_quality_of_odd_texts(spark):
    model = quality.fit_on(spark.createDataFrame([], "text string"))
    found = applied(spark, quality.judge(model, "text"), ODD_TEXTS)
    assert [r.kept for r in found[:4]] == [False, False, False, True]


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    often = {run for run, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_compression_statistics(spark):
    texts = [r.text for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("text").collect()]
    texts += ODD_TEXTS + ["a b c a b c", "x\nx\n \n \nx y", "a a a a"]
    for text, row in zip(texts, applied(spark, compression.check("text"), texts)):
        assert tuple(row)[:5] == brute_statistics(text or "")
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)


def test_compression_bands(spark):
    random = np.random.default_rng(1)
    prose = " ".join("".join(chr(97 + c) for c in random.geometric(0.12, random.integers(2, 9)) % 26) for _ in range(900))
    noise = " ".join(random.bytes(6).hex() + chr(0x4E00 + i) for i in range(900))
    loop = " ".join(f"{PROSE.split()[i % 19]}{i % 7}" for i in range(3000))
    kept = [compression.measure(t)[6] for t in (prose, prose + loop * 3, loop)]
    assert kept == [True, False, False]
    data = noise.encode()
    assert compression.outside(100_000, 90_000) and not compression.outside(len(data), len(data) // 2)
    assert compression.measure(prose)[7] == len(prose) / len(zstandard.ZstdCompressor(level=3).compress(prose.encode()))


def test_compression_reaches_the_end_of_a_text():
    random = np.random.default_rng(1)
    prose = " ".join("".join(chr(97 + c) for c in random.geometric(0.12, random.integers(2, 9)) % 26) for _ in range(900))
    encoded = base64.b64encode(random.bytes(2_925)).decode()  # made up: random bytes after clean text
    spoilt = compression.measure(prose[:4_100] + encoded)
    assert not compression.outside(8_000, round(8_000 / spoilt[7])) and not spoilt[5]
    assert spoilt[8] == 3_904 / 8_000 and not spoilt[6]
    assert compression.measure(prose[:4_100])[6] and compression.measure(prose[:4_096])[8] == 0


@pytest.mark.parametrize("by_bytes", [True, False])
def test_token_counts_equal_a_tokenizer(by_bytes):
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "aba": -3.0, "▁": -1.0, "▁a": -2.0, "bb": -1.5, "é": -2.0}
    pieces = [("<unk>", -1.0), *[(f"<0x{i:02X}>", -1.0) for i in range(256)] * by_bytes, *scores.items()]
    real = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=by_bytes))
    real.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    counter, random = tokens.Counter(tokens.Vocabulary(scores, by_bytes)), np.random.default_rng(2)
    for _ in range(2000):
        text = "".join(random.choice(list("abéx日 \n"), random.integers(0, 12)))
        assert counter.of_text(text) == len(real.encode(text).ids), text


def test_token_counts_of_odd_texts(spark):
    found = applied(spark, tokens.count_tokens(tokens.Vocabulary({"▁word": -1.0, "▁": -3.0}, True), "text"), ODD_TEXTS)
    assert found[:2] == [0, 0] and found[6] == 30_001


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href=x>Home</a></li><li><a>News</a></li></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy</div>%s<aside>Side</aside><div id="comments"><p>Nice post</p></div>
<form><input value=1>Search</form><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    article = "<h1>A &amp;  B</h1><p><b>One</b>two<br>three<p>F&#252;nf &lt;\n 6</p><div class='advert'>Ad<div>x</div></div><p>End"
    text = "A & B Onetwo three Fünf < 6 End"
    marked = PAGE % f"<article>{article}</article>"
    plain = PAGE % f"<div class=content>{article}</p><p>{PROSE}</p></div>"
    cut = marked[: marked.index("End") + 2]
    found = applied(spark, html.extract("text"), [marked, plain, cut, None, "", "<p", "text", "<b>" * 9000])
    assert [r.text for r in found] == [text, f"{text} {PROSE.strip()}", text[:-1], "", "", "", "text", ""]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]


def test_page_text_outside_the_marked_articles():
    cards = "".join(f"<article><h3>Card {i}</h3><p>A teaser for story {i}.</p></article>" for i in range(4))
    story = f"<div><h1>Story</h1><p>{PROSE}</p><p>{PROSE}</p></div>"
    for body in (story + cards, cards + story):
        assert html.main_text(PAGE % body) == f"Story {PROSE}{PROSE}".strip()


def test_page_text_in_several_stretches():
    links = "<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li><li><a href=z>Three</a></li></ul>"
    adverts = "<div class=ad>Buy</div>" * 3
    first, second = f"<p>First. {PROSE}</p>", f"<p>Second. {PROSE}</p>"
    both = f"First. {PROSE}Second. {PROSE}".strip()
    assert html.main_text(PAGE % f"<div>{first}{adverts}{second}</div>") == both
    assert html.main_text(PAGE % f"<article>{first}</article><article>{second}</article>") == both
    assert html.main_text(PAGE % f"{links}<div>{first}{links}<p>End.</p></div>{links}") == f"First. {PROSE}One Two Three End."


def test_page_text_keeps_all_of_the_article():
    story = f"<p>{PROSE}</p>"
    prose = PROSE.strip()
    linked = '<h1><a href="/x">Title</a></h1>'
    for body, text in {
        f"<article>{linked}{story}</article>": f"Title {prose}",
        f"<div>{linked}{story}</div>": f"Title {prose}",
        f'<div>{story}<p><a href="/more">The end</a></p></div>': f"{prose} The end",
        f"<article>{story}</article><article><p>Brief update.</p></article>": f"{prose} Brief update.",
        f"<div>{story}{'<div class=ad>Buy</div>' * 3}<p>Short end.</p></div>": f"{prose} Short end.",
        f'<article><div class="entry-header"><h1>Title</h1></div>{story}</article>': f"Title {prose}",
        f'<div class="content-sidebar-wrap">{story}</div>': prose,
        f'<article class="post tag-search">{story}</article>': prose,
        f"<form action=x>{story}</form>": prose,
    }.items():
        assert html.main_text(PAGE % body) == text, body


def test_page_text_without_furniture_of_nested_elements():
    story = f"<p>{PROSE}</p>"
    side = f"<table><tr><td>{PROSE}<tr><td>More</table>"
    menu = "<ul><li class=menu-item><a>One</a><ul><li>Sub one<li>Sub two</ul><li class=menu-item>Two</ul>"
    comments = f"<div class=comments>{f'<div><p>{PROSE}</p></div>' * 4}</div>"
    for body in (f"<table><tr><td class=sidebar>{side}</td><td>{story}</td></tr></table>", f"{menu}<div>{story}</div>", f"<div>{story}</div>{comments}"):
        assert html.main_text(PAGE % body) == PROSE.strip(), body


def test_every_language_has_a_landmark():
    """250 made-up languages, each with its own letters; far more than there are landmarks by default."""
    def text(number, seed):
        rng = random.Random(number)
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 5)
        return " ".join("".join(random.Random(seed * 99 + i).choices(letters, k=6)) for i in range(60))

    numbers = [n for n in range(250) for _ in range(3)]
    model = language.fit([text(n, i) for i, n in enumerate(numbers)], [f"l{n:03}" for n in numbers])
    found = model.scores([text(n, 5000 + n) for n in range(250)]).argmax(1)
    assert (found == range(250)).mean() > 0.95
