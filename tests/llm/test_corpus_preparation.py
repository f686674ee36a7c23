"""Filter audit, page text and fill-in-the-middle examples against brute-force versions."""

import hashlib
import itertools
import re

import pytest

from revlens.llm import fill_in_middle, filter_audit, main_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG_TEXT = " ".join(f"w{k}" for k in range(30_000))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for these tests; columns beside the id, text and source have names that operators use inside."""
    plain = " ".join(f"word{k}x" for k in range(60))
    texts = [plain, None, "", plain, plain.upper(), "a b " * 40, "a b " * 40, "short $", plain + " &", LONG_TEXT, "é" * 99, "x<P>y " * 60, "", plain, "naïve\U0001f600" * 900, "abc" * 4000]
    rows = [(k * 7 % 31, text, [None, "web", "", "books"][k % 4], "extra", k, 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string, mask int, n int").repartition(3).cache()


def failed(rows: list) -> dict[int, set[str]]:
    out = {}
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search(r"[#$%&*|]", text), "E": any((o.text or "") == text and o.doc_id < r.doc_id for o in rows)}
        out[r.doc_id] = {name for name, bad in tests.items() if bad}
    return out


def test_filter_audit_equals_brute_force(spark, docs):
    marks = [(0, 1, 0), (7, 0, 1), (14, None, 1), (21, 1, 1), (21, 1, 1), (None, 1, 1), (999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(filter_audit.failure_masks(docs, labels)).collect()}
    rows = docs.collect()
    fails, want = failed(rows), {}
    good, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    for part in {r.source or "" for r in rows}:
        ids = {r.doc_id for r in rows if (r.source or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                before = {d for d in ids - left if name in fails[d]}
                left -= gone
                shapley[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(before), sum(fails[d] == {name} for d in ids), len(gone & good), len(gone & toxic), name]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    assert got == {key: tuple(row) for key, row in want.items()}


def test_swaps_reach_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for level in filter_audit.swaps(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def test_examples_equal_brute_force(docs):
    out = fill_in_middle.fill_in_middle(docs)
    restored = {r.doc_id: r[1] for r in out.select("doc_id", fill_in_middle.original_text(out.output, out.form)).collect()}
    found, forms = {r.doc_id: r for r in out.collect()}, set()
    for row in docs.collect():
        text, got = row.text or "", found[row.doc_id]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (got.n, got.form, got.prefix_chars, got.middle_chars, got.output) == (len(units), *want)
        assert restored[row.doc_id] == text
        forms.add(got.form)
    assert forms == {"plain", "spm", "psm"}


def test_page_text_leaves_markup_and_furniture_out():
    # a page made up for this test
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><header><h1>Site</h1></header>
      <nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> --><div class="top ad-box ad"><div>Buy</div> now</div><article><header><h1>Fish &amp; chips</h1></header>
      <p title="a>b">One <b>bo</b>ld&nbsp;word,<br>next   line<p>1 &lt; 2<div class="comments"><p>First!</p></div><form>Mail?</form></article><p>Outside</p><footer>&copy; x</footer>"""
    assert main_text.page_blocks(page) == ["Fish & chips", "One bold word, next line", "1 < 2"]
    assert main_text.page_blocks("just text &amp more") == ["just text & more"]
    assert main_text.page_blocks("<div class=ad>never closed<article><p>a</article>") == ["a"]
    assert main_text.page_blocks("") == main_text.page_blocks("<nav>x") == main_text.page_blocks("<script>x") == []
    assert main_text.page_blocks("<p a='" + "x" * 3_000_000) == []


def test_strings_on_many_pages_of_a_host_are_removed(spark):
    # pages made up for this test: a box without marks on each, one article on several, one page that exists twice
    box = "sign up for our letter today and never miss any story again"
    words = lambda k: " ".join(f"w{k}n{i}" for i in range(40))
    pages = [(k, f"https://a.example/{k}", f"<p>{words(k)}</p><div>{box}</div><p>{words('same') if k % 4 == 0 else f'end{k}'}</p>") for k in range(24)]
    pages += [(100, "https://a.example/0?again", pages[0][2]), (101, None, None), (102, "https://b.example/", f"<div>{box}</div>"), (102, "https://b.example/", "")]
    table = spark.createDataFrame([(*row, "extra") for row in pages], "page_id bigint, url string, html string, host string")
    got = sorted((r.page_id, r.url, r.text) for r in main_text.extract(table).where("page_id < 101").collect())
    assert got == [(k, url, "\n\n".join([words(0 if k == 100 else k), words("same") if k % 4 == 0 else f"end{0 if k == 100 else k}"])) for k, url, _ in pages[:25]]
    assert sorted(r.text for r in main_text.extract(table).where("page_id > 100").collect()) == ["", "", box]


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert filter_audit.audit(filter_audit.failure_masks(none, none.selectExpr("doc_id", "n as quality", "n as toxic"))).count() == 0
    assert main_text.extract(none.selectExpr("doc_id as page_id", "text as url", "text as html")).count() == 0
