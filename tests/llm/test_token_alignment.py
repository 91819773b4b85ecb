"""Alignments equal those of whole texts encoded at once, however the texts are cut."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from spanwood.llm.token_alignment import align_tokens, model_paths

# Made-up texts with white space, control strings and marks where they are hard to cut.
TEXTS = [None, "", " ", "  ", "a", "a ", "a  b", " lead", "x\n y", "x \n\n y  z", "tab\t b", "<|endoftext|> <s> <unk> <0x41>",
         "▁ mark", "a▁b", "nb  sp　 x  y", "é école 漢字 漢字漢字 かな", "a" * 300, "ab " * 100, "1234 567,89 -- ...",
         "it's we'll I'M", "\x00 \x01 x", "👩‍👩‍👧 ok", "word " * 50 + "▁" + " word" * 50, "ends in spaces  ", "“quote” x — y"]
TEXTS += TEXTS[15:20]  # repeated texts
SCHEMA = "doc_id long, text string, id string, row int, groups string"


def expected(texts):
    a_model, b_model = Tokenizer.from_file(model_paths()[0]), SentencePieceProcessor(model_file=model_paths()[1])
    a_model.encode_special_tokens = True
    alphabet = decoders.ByteLevel()

    def ends(tokens, size):
        total, found = 0, []
        for token in tokens:
            total += size(token)
            found.append(total)
        return found

    rows, held = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        assert alphabet.decode([a_model.id_to_token(i) for i in a]) == " " + text
        ends_a = ends(a, lambda i: len(a_model.id_to_token(i)))  # one character for each byte
        ends_b = ends(b, lambda i: 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode()))
        groups, from_a, from_b = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append((a[from_a:to_a], b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        links = Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b)
        held.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    top = {}
    for (x, _), n in held.items():
        top[x] = max(top.get(x, 0), n)
    result = []
    for row in rows:
        if row is None:
            result.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        result.append((n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == top[p[0]]),
                       sum(n * held[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest()))
    return dict(enumerate(result))


@pytest.mark.parametrize("range_bytes", [1 << 20, 7, 40])
def test_alignment_matches_whole_texts(spark, range_bytes):
    docs = spark.createDataFrame([(i, text, "clash", 1, "clash") for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = {row[0]: tuple(row)[1:] for row in align_tokens(docs, range_bytes=range_bytes).collect()}
    assert found == expected(TEXTS)


def test_small_blocks_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(TEXTS)], SCHEMA)
    found = {row[0]: tuple(row)[1:] for row in align_tokens(docs, block_bytes=50).collect()}
    assert found == expected(TEXTS)
    assert align_tokens(docs.where(F.lit(False))).count() == 0
