import re

from panefold.llm.decontaminate import find_passages, remove_contaminated

from .words import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[w]
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def cases():
    items = [(1, prose(1, 25)), (2, "Short item, of six words only!"), (3, None), (4, " -- "), (10, prose(1, 25)), (5, "Ünique"),
             (6, prose(6, 10)), (7, prose(7, 11)), (7, prose(7, 11)), (None, prose(8, 12))]
    one, six = words_of(items[0][1]), items[6][1]
    docs = [(0, prose(50, 80) + " " + items[0][1].upper() + " " + prose(51, 30)), (1, " ".join(one[3:13])), (2, " ".join(one[3:12])),
            (3, "say: SHORT item of -six- words, only"), (4, None), (5, ""), (6, "ünique x ÜNIQUE ünique"), (7, six + " " + six),
            (8, six[:-3]), (9, (items[7][1] + " ") * 3), (9, prose(60, 5000)), (None, six), (11, prose(8, 12)), (12, "of six words")]
    return docs, items


def test_equals_brute_force(table):
    docs, items = cases()
    found = find_passages(table(docs, "doc_id long, text string"), table(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str)
    named = [(i, t) for i, t in items if i is not None]
    want = {str(r[0]): r for r in plain(docs, named)}
    for row in got:
        if row[0] not in (9, 11):
            assert row == want[str(row[0])]
    assert [r[2:] for r in got if r[0] == 9] in ([(33, ["7"]), (0, [])], [(0, []), (33, ["7"])])
    assert [r[2:] for r in got if r[0] == 11] == [(12, [])]  # an item without an id still marks its words


def test_removal_keeps_clean_rows_and_columns(table):
    docs, items = cases()
    table_ = table([(i, t, "x") for i, t in docs], "doc_id long, text string, n_hit string")
    left = remove_contaminated(table_, table(items, "item_id long, text string"))
    assert left.columns == table_.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 8, 9, 12]
    assert remove_contaminated(table_, table(items, "item_id long, text string").limit(0)).count() == len(docs)
    assert find_passages(table_.limit(0), table(items, "item_id long, text string")).count() == 0
