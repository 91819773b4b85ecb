"""Licence notices in made-up texts."""

import pytest

from spanwood.llm.license_notices import TEMPLATES, WORD, find_notices, telling_words

READY = {name: WORD.findall(text.lower()) for name, text in TEMPLATES.items()}


def notices(text):
    return [(name, text[start:end]) for name, _, start, end in find_notices(text, READY, telling_words(READY), 0.8)]


def test_a_notice_after_a_weak_match_is_found():
    text = "The MIT License is short. Under it, code is released freely. Released under the MIT License. Enjoy."
    assert notices(text) == [("MIT", "Released under the MIT License")]


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_notice_is_told_from_its_relatives(name):
    text = f"Some words before. {TEMPLATES[name]} Other words follow. {TEMPLATES[name]}"
    assert [found for found, _ in notices(text)] == [name, name]


def test_short_notices_in_a_row_are_all_found():
    assert len(notices("Some text. " + "Released under the MIT License. " * 5)) == 5


def test_common_families_are_known():
    text = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General " \
           "Public License as published by the Free Software Foundation; either version 2.1 of the License, or later."
    assert [name for name, _ in notices(text)] == ["LGPL-2.1 program notice"]


@pytest.mark.parametrize("name", ["GPL", "BSD", "ISC", "MIT"])
def test_a_sentence_counts_for_the_licence_that_it_names(name):
    sentence = f"Released under the {name} License"
    assert notices(f"First {sentence}. More text.") == [(name, sentence)]
    other = "BSD" if name == "MIT" else "MIT"
    assert [found for found, _ in notices(f"{sentence}. Released under the {other} License.")] == [name, other]


def test_unknown_names_are_not_taken_for_others():
    assert notices("Released under the Fancy License. Licensed under the Apache License, Version 1.1") == []


def test_the_title_of_a_licence_file_is_found():
    assert notices("The MIT License (MIT)\n\nCopyright") == [("MIT title", "The MIT License (MIT")]


def test_places_are_those_of_the_text_as_given():
    text = "İİİ İstanbul. Released under the MIT License."
    assert notices(text) == [("MIT", "Released under the MIT License")]
