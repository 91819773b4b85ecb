"""A unigram model of a few pieces, written by hand for the test."""

from spanwood.llm.piece_tokens import CONTROL, UNIGRAM, UNKNOWN, PieceModel, build_tokenizer


def test_control_symbols_in_a_text_are_ordinary_text():
    symbols = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces = [("\u2581", -2.0, 1), ("<", -3.0, 1), ("s", -3.0, 1), (">", -3.0, 1), ("\u2581a", -1.0, 1)]
    tokenizer = build_tokenizer(PieceModel(symbols + pieces, UNIGRAM, False, b"", True, False))
    ids = tokenizer.encode("a <s> s", add_special_tokens=False).ids
    assert ids == [7, 3, 4, 5, 6, 3, 5] and tokenizer.decode(ids, skip_special_tokens=False) == "a <s> s"
    assert tokenizer.encode("az", add_special_tokens=False).ids == [7, 0]
