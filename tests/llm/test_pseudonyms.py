"""What counts as personal data is replaced, in every script, and nothing else is. All personal data here is made up."""

import re
from collections import Counter

import pytest

from tallyhouse.llm.pseudonyms import pseudonymise


@pytest.mark.parametrize(
    "text, kind",
    [("０９０-１２３４-５６７８", "phone"), ("٠١٢ ٣٤٥ ٦٧٨٩", "phone"), ("用户@例え.テスト", "email"), ("jörg@example.com", "email"), ("４１１１ １１１１ １１１１ １１１１", "card"),
     ("2001:db8:0:1:2:3:4:5", "ip"), ("fe80::1ff:fe23:4567:890a", "ip"), ("phone 5551234567", "phone"), ("(017) 555-7713", "phone"), ("５.６.７.８", "ip")],
)
def test_found_values_change(text, kind):
    counts = Counter()
    new = pseudonymise(f"日本 {text}, 7", b"key", counts)
    assert counts == {kind: 1} and text not in new and new.startswith("日本 ") and new.endswith(", 7")
    value = text.removeprefix("phone ")
    kept = set(re.findall(r"\d+", value)) & set(re.findall(r"\d+", new))
    assert not {x for x in kept if len(x) > 2}
    assert pseudonymise(f"日本 {text}, 7", b"key") == new != pseudonymise(f"日本 {text}, 7", b"other")


@pytest.mark.parametrize("text", ["rows 100 200 300 400", "dims 1024 768 1024", "at 12:30:45", "std::abs", "mac 00:1b:63:84:45:e6", "第１２３章", "1 000 000 000", "scores 12 34 56 78 90"])
def test_plain_numbers_stay(text):
    counts = Counter()
    assert pseudonymise(text, b"key", counts) == text and not counts
