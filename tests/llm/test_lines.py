import random

from starkeep.llm import lines


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(rows):
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for number, line in enumerate((text or "").split("\n")):
            words = line.split(" ")
            if line.strip():
                near = len(words) >= 5
                if any(words == old or near and len(old) >= 5 and one_word_apart(words, old) for old in seen):
                    seen.append(words)
                    continue
                seen.append(words)
            kept.append(number)
        out[doc_id] = None if text is None else kept
    return out


def made_up_rows():
    rng = random.Random(3)
    some = lambda n: [rng.choice("abcdefghijkl") * rng.randrange(1, 3) for _ in range(n)]
    base = [some(n) for n in (2, 3, 4, 5, 6, 7, 12, 40)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "a  b   c\n" * 3)]
    for doc_id in range(4, 60):
        text = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(base)) if rng.random() < 0.7 else some(rng.randrange(1, 9))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(line))
                line[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"], [str(doc_id)]])
                line = line or ["x"]
            text.append(" ".join(line))
        rows.append((doc_id, "\n".join(text)))
    return rows


def test_same_lines_stay_as_by_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.kept for r in lines.kept_lines(docs).collect()}
    assert found == by_brute_force(rows)


def test_short_lines_and_ones_without_spaces_stay_once(spark):
    texts = ["Menu\n\nabout us\n \t\nMenu", "about us\n\n今日は天気がいいので散歩に行きます", "今日は天気がいいので散歩に行きます\na\tb\tc\na\tb\tc\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept for r in lines.kept_lines(docs).collect()}
    assert found == {0: [0, 1, 2, 3], 1: [1, 2], 2: [1, 3]}


def test_near_copies_among_lines_of_few_distinct_words(spark):
    rng = random.Random(7)
    rows = []
    for doc_id in range(0, 400, 2):
        line = rng.choices("01", k=12)
        rows.append((doc_id, " ".join(line)))
        at = rng.randrange(12)
        line[at : at + rng.choice([0, 1])] = rng.choice([[], ["0"], ["1"]])
        rows.append((doc_id + 1, " ".join(line)))
    found = {r.doc_id: r.kept for r in lines.kept_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == by_brute_force(rows)


def test_documents_lose_lines_and_keep_other_columns(spark):
    # Made-up rows with repeated ids, column names that the operator uses itself, and a null id.
    rows = [
        (1, "one two three\nshort", 7, "k"), (1, "one two three\nshort", 7, "k"), (2, "one two three", 8, "k"),
        (3, "one two three\nfour five six", None, None), (4, None, 9, "k"), (None, "", 1, "k"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int, kept string")
    found = lines.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [rows[0], rows[1], (3, "four five six", None, None), rows[4], rows[5]], key=str
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.kept_lines(docs).count() == lines.drop_repeated_lines(docs).count() == 0
