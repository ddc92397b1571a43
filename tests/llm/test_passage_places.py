"""Places of repeated passages inside one text, and the hashing they rest on."""

import numpy as np

from relata.llm import text
from relata.llm.line_dedup import first_places, find_pieces


def test_first_place_of_a_repeated_passage():
    # Made-up texts: the second repeats its own lines, the first holds them too.
    data = b"a. b. c.", b"a. b. c. a. b. c."
    found = find_pieces(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 3)
    assert list(found.text) == [0, 1, 1, 1, 1]
    assert list(found.start) == [0, 0, 1, 2, 3]
    assert list(first_places(found)) == [0, 0, 1, 2, 0]


def test_powers_are_worked_out_once():
    short, longer = text._powers(3, 5), text._powers(3, 9)
    assert np.shares_memory(short, longer) and list(short) == [1, 3, 9, 27, 81]
    assert len(text._powers(3, text.SLICE + 2)) == text.SLICE + 2
