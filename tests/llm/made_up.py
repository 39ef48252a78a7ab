"""Rows made up for these tests, odd ones included."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                          T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def texts(seed=1):
    """Ordinary texts, copies, near copies and odd texts: null, empty, blank, one word, very long, not ASCII."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randrange(1, 300), 5000) for _ in range(40)]
    near = [" ".join([*plain[1].split(), f"x{i}"]) for i in range(5)]
    lines = ["same line here\n" * 30, "a b c a b c a b c " * 20, "one\ntwo\n\none\n \n one\ntwo"]
    odd = [None, None, "", "", " \t\n ", "word", "two words", "Ünïcode Straße ÀÉ x ΣΑΣ. don't <|endoftext|> 123 漢字", "x" * 5000,
           "#*$%& <|> a", plain[0].upper(), "\x0b\x0cA\x0bb\x0cc", "sentence. ends, here! \U0001f600\U0001f600"]
    return plain + plain[:3] * 3 + near + lines + odd + [sentence(rng, 30000, 50000)]


def documents(spark, rows=None):
    if rows is None:
        rows = [(i * 3 % 101, t, "en", f"s{i % 4}" if i % 7 else None, 0) for i, t in enumerate(texts())]
        rows += [(None, "a text without id " * 5, None, "s1", None), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_row(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)
