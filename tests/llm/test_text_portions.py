"""How much text the encoder takes at a time."""

from spanwood.llm.piece_tokens import _portions


def test_texts_are_encoded_in_small_portions_of_whole_texts():
    texts = ["some words " * 500] * 200
    runs = list(_portions(iter(texts)))
    assert [text for run in runs for text in run] == texts
    assert max(sum(map(len, run)) for run in runs) < 300_000
