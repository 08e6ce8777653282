"""Fill-in-the-middle, source divergence and secret scans against brute force, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from driverlens.llm import fill_in_middle, queries, secret_scan, source_divergence
from driverlens.llm.automaton import Automaton, Positions


def texts_with_lines():
    rng = random.Random(3)
    lines = lambda n: "".join(rng.choice(["one", "Ünï", "日本 語", "", " "]) + rng.choice(["\n", "\n", "\r\n", " more\n"]) for _ in range(n))
    texts = [lines(rng.randint(0, 9)) + rng.choice(["", "end"]) for _ in range(60)]
    return [*texts, None, "", "\n", "a", "has <P> inside\nand more", "<P", lines(4000)]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a made-up documents table for the jobs by name."""

    def write(rows, schema):
        folder = tmp_path_factory.mktemp("tables")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
        return str(folder)

    return write


def test_rearranged_texts_and_their_way_back(spark, tables):
    texts = texts_with_lines()
    expected = {}
    for doc, text in enumerate(texts):
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest(f"7:{doc}")[at : at + 8], 16) for at in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text):
            form, output, chars = "plain", text, (None, None)
        else:
            form = "spm" if h[3] % 100 < 50 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            chars = len(prefix), len(middle)
        expected[doc] = (len(units), form, *chars, digest(output), digest(text))
    found = queries.rearranged_texts(spark, tables(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(texts)
    assert {f for _, f, *_ in expected.values()} == {"plain", "psm", "spm"}


def test_rearranging_keeps_other_columns_and_rows(spark):
    rows = [(None, "a\nb", 1), (None, "a\nb", 1), (1, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, form int").withColumn("source", fill_in_middle.F.lit("s"))
    found = fill_in_middle.fill_in_middle(docs).collect()
    assert len(found) == 3 and {r["source"] for r in found} == {"s"} and found[0]["output"] == found[1]["output"]
    never = fill_in_middle.fill_in_middle(docs, arranged=0).collect()
    assert {r["form"] for r in never} == {"plain"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def by_hand(rows, least, top):
    """The differences between sources, worked out term by term."""
    in_docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        in_docs[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        sources[lang].add(source)
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in (*names, None)}
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 2) // (total[s] + 2 * len(kept)) for t in kept} for s in total}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(-sum(f(share[s][t], share[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-f(share[s][t], share[None][t]), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def test_differences_between_sources(spark, tables, monkeypatch):
    rng = random.Random(5)
    words = [*(f"w{chr(97 + a)}{chr(97 + b)}" for a in range(9) for b in range(26)), "Été", "日本", "z9z", "The"]
    say = lambda bias: " ".join(words[min(int(rng.expovariate(bias)), len(words) - 1)] for _ in range(rng.randint(0, 90)))
    rows = [(say(0.02 * (1 + i % 4)), "de" if i % 7 == 0 else "en", "hot" if i % 3 else f"s{i % 5}") for i in range(400)]
    rows += [(None, "en", "silent"), ("the The the", None, None), ("few words", "fr", "a"), ("", "fr", "b"), rows[0], rows[0]]
    monkeypatch.setattr(source_divergence, "_BLOCK_TERMS", 70)  # so that terms lie in several blocks
    found = queries.diverging_sources(spark, tables(rows, "text string, lang string, source string")).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 10, 10)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence.divergence(docs, 1, 3).collect())) == by_hand(rows, 1, 3)
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_doubles(spark):
    n, total = 10**15 + 7, 3 * 10**16 + 1
    share = source_divergence.smoothed_share(source_divergence.F.lit(n), source_divergence.F.lit(total), source_divergence.F.lit(11))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (n + 2) // (total + 22)


# Parts of credentials made up for the test; none is real.
PARTS = ["password", "Token", "secret", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "abcdef12", "0123456789abcdef" * 2, "ABCD1234EFGH"]
PARTS += ["x", "\n", "é", "日", ".", "eyJ", "ghp_", "a" * 40, "-----BEGIN ", "PRIVATE KEY-----", "xoxb-"]


def test_secrets_equal_those_of_regular_expressions(spark, tables):
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += [None, "", "token=secret: abcdefgh1", "x " * 50_000 + "Secret = 'abcdefgh'"]
    kinds = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8)]
    kinds += [("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    found = queries.secrets_in_documents(spark, tables(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(kinds) for m in re.finditer(p, texts[row["doc_id"]] or "") if len(m[g]) >= least]
        names = [f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(spans)]
        counts = Counter(k for _, k, _ in spans)
        assert row[1:5] == (counts[0], counts[1], counts[2], digest(",".join(names)))
        assert set(names) <= set(row["spans"].split(","))
    assert any("private_key" in r["spans"] for r in found) and any("hosting" in r["spans"] for r in found)


def test_secrets_in_odd_rows(spark):
    docs = spark.createDataFrame([("secret: abcdefgh", 1), (None, 2), (None, 2)], "text string, secrets int")
    assert sorted(len(r["secrets"]) for r in secret_scan.find_secrets(docs).collect()) == [0, 0, 1]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "[^a-c]x{2,3}y?z", "(?:ab){2,}c|d.e", r"\x41+\.\d{3}", "a{3}b{0,2}c"])
def test_automaton_finds_where_patterns_match(pattern):
    rng, automaton = random.Random(7), Automaton([Positions(pattern), Positions("bc")])
    for _ in range(3000):
        text = "".join(rng.choice("aabbccdexxyzA.019\n") for _ in range(rng.randint(0, 20))).encode()
        wanted = {(at, n) for n, p in enumerate((pattern, "bc")) for at in range(len(text)) if re.compile(p.encode()).match(text, at)}
        assert {(at, n) for at, numbers in automaton.matches(text) for n in numbers} == wanted
