import random

from pyspark.sql import functions as F

from eventflow.llm.near_copies import shingles
from eventflow.llm.repeated_paragraphs import drop_repeated_paragraphs


def test_keeps_the_first_of_each_group(make_docs):
    long = " ".join(f"word{n}" for n in range(60))
    other = " ".join(f"other{n}" for n in range(30))
    docs = make_docs([(1, f"title\n{long}\n{other}"), (2, f"title\n{long} end\nown"), (3, None), (4, f"{other}\n\n{other}")])
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_paragraphs(docs).collect()}
    assert found == {1: (f"title\n{long}\n{other}", 0), 2: ("title\nown", 1), 3: ("", 0), 4: ("", 2)}
    assert drop_repeated_paragraphs(docs.limit(0)).count() == 0


def test_passages_go_wherever_they_stand(make_docs):
    """Numbered words made up for the test."""
    def words(name, n):
        return [f"{name}{k}" for k in range(n)]

    passage = words("p", 60)
    text = " ".join(passage)
    short_lines = "\n".join(" ".join(passage[k:k + 6]) for k in range(0, 60, 6))
    one, two, three = (" ".join(words(name, 80)) for name in ("one", "two", "three"))
    docs = make_docs([(1, f"{one} {text} é {one[:9]}"), (2, f"{two} {text} after\nnext"), (3, f"head\n{short_lines}\nend"),
                      (4, f"{three} {' '.join(passage[:40])}"), (5, f"x {text.upper()} {three[:20]} {' '.join(words('q', 55))} "
                                                                  f"{three[:30]} {' '.join(words('q', 55))} z"),
                      (6, "again " * 300)])
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_paragraphs(docs).collect()}
    assert found == {
        1: (f"{one} {text} é {one[:9]}", 0), 2: (f"{two} after\nnext", 1), 3: ("head\nend", 1),
        4: (f"{three} {' '.join(passage[:40])}", 0), 5: (f"x {three[:20]} {' '.join(words('q', 55))} {three[:30]} z", 2),
        6: ("again " * 300, 0)}


def test_passages_run_on_over_removed_lines(make_docs):
    """Numbered words made up for the test: 30 equal words before and after a line that goes."""
    one, two, line = (" ".join(f"{name}{n}" for n in range(30)) for name in ("one", "two", "line"))
    docs = make_docs([(1, f"{line}\nmore"), (2, f"a {one}\n{line}\n{two} b"), (3, f"c d e f g h i j k l {one}\n{line}\n{two} m n o p q r s t u")])
    found = {r.doc_id: r.text for r in drop_repeated_paragraphs(docs).collect()}
    assert found[1] == f"{line}\nmore" and found[2] == f"a {one}\n{two} b"
    assert found[3] == "c d e f g h i j k l \nm n o p q r s t u"


def test_equals_a_brute_force_search(make_docs):
    """Random words made up for the test; some paragraphs are copied with a few words changed."""
    rng = random.Random(4)
    pool = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(20, 70))] for _ in range(60)]
    rows = []
    for n in range(80):
        lines = []
        for words in rng.sample(pool, 3):
            words = list(words)
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = "changed"
            lines.append(" ".join(words))
        rows.append((n, "\n".join(["short line", *lines, ""])))
    rows += [(None, None), (80, "Word " * 20_000), (81, "wOrd\t" * 20_000), (82, "")]

    places = [(i, n) for i, text in rows for n, line in enumerate((text or "").split("\n")) if len(line.split()) >= 20]
    sets = [set(shingles(dict(rows)[i].split("\n")[n]).tolist()) for i, n in places]
    group = list(range(len(places)))
    for a in range(len(places)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    gone = {place for place, g, n in zip(places, group, range(len(places)), strict=True) if g != n}
    expected = {i: "\n".join(line for n, line in enumerate((text or "").split("\n")) if (i, n) not in gone) for i, text in rows}
    found = drop_repeated_paragraphs(make_docs(rows + rows[:2]).withColumn("row", F.lit("x"))).collect()
    assert len(found) == len(rows) + 2 and len(gone) > 100
    assert {r.doc_id: r.text for r in found} == expected
