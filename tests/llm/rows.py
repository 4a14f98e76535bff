"""Small document tables with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, keys string, node long, chunk int"


def sentence(rng, n):
    return " ".join(rng.choice(["Alpha", "beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "theta"]) + str(rng.randint(0, 40))
                    for _ in range(n))


def odd_documents(seed=1):
    """Copies, near copies, shared lines and passages, nulls, blanks, one long text, and a repeated row."""
    rng = random.Random(seed)
    base, passage = [sentence(rng, 120) for _ in range(6)], sentence(rng, 50)
    line = "  This line stands in MANY documents \t"
    texts = [None, "", " \n\t ", "one", "two words", "\n\n", *base, base[0], base[0].upper(), base[1].lower(),
             base[2] + " end", base[2] + " another end", "start " + base[2], f"{base[3]}\n{line}\nmore", f"{line}\nx", line.strip().lower(),
             sentence(rng, 40) + " " + passage, passage + "  " + passage, sentence(rng, 9) + "\n" + passage.replace(" ", "\n"),
             " ".join(sentence(rng, 3000) for _ in range(2)), "emoji 🎉 and no-break  space's   end<|endoftext|>  after "]
    rows = [(i * 7 % 1009, text, "clash", i, i) for i, text in enumerate(texts)]
    return rows + [rows[7]]


def documents(spark, rows=None):
    """A table with extra columns whose names the library uses itself."""
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).repartition(3)
