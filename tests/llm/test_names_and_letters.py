"""Extra columns whose names the operators use themselves, many letters, and special tokens in texts.  Texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storepulse.llm import exact_dedup, language_id, line_dedup, mixing, packing, quality_model, quality_rules, simhash
from storepulse.llm.queries import tokenizer_file

NAMES = ["content", "Score", "N_Lines", "_key", "good_id", "key", "row", "nr", "at"]


@pytest.fixture(scope="module")
def named(spark):
    rows = [(i, " ".join(f"word{(i * j) % 17}" for j in range(40)) + f" {i}", "en", f"s{i % 2}", *[f"{n}{i}" for n in NAMES]) for i in range(12)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in NAMES))


@pytest.mark.parametrize("operator", [
    exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, mixing.mixed_documents, quality_rules.drop_low_quality,
    line_dedup.drop_shared_lines, lambda docs: language_id.identify_languages(docs, docs),
    lambda docs: quality_model.classify(docs, docs.select("doc_id"))], ids=["exact", "near", "mix", "rules", "lines", "language", "model"])
def test_extra_columns_stay_as_they_are(named, operator, tmp_path):
    found = operator(named)
    found.write.parquet(str(tmp_path / "out"))
    for row in named.sparkSession.read.parquet(str(tmp_path / "out")).collect():
        for name in set(NAMES) & set(found.columns):
            assert row[name] == f"{name}{row.doc_id}"


def test_languages_with_many_letters():
    """Two made-up languages use the same common letters and differ only in hundreds of rarer ones."""
    rng = np.random.default_rng(6)
    sets = {"one": range(0x4E00, 0x4E00 + 400), "two": range(0x4E00 + 400, 0x4E00 + 800)}
    write = lambda points, n: "".join(chr(rng.choice(points)) if rng.random() < 0.5 else rng.choice(list("aeiou ")) for _ in range(n))
    model = language_id.LanguageModel({name: [write(points, 500) for _ in range(20)] for name, points in sets.items()})
    for name, points in sets.items():
        assert model.predict([write(points, 300) for _ in range(10)])[0] == [name] * 10


def test_special_tokens_are_the_tokenizers_own():
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    direct = Tokenizer.from_file(tokenizer_file())
    texts = ["a <|endoftext|> b", "a<|endoftext|>B, c", "no token", None, "<|ENDOFTEXT|> x", "<|startoftext|>", "", "Ends. <|endoftext|>"]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [direct.encode(t or "", add_special_tokens=False).ids for t in texts]
