"""The kind of each re-versioning change, checked against a plain Python classification."""

import unicodedata
from collections import Counter

import pytest

from starkeep.jobs import dimensions
from starkeep.jobs.dimensions import _changes
from starkeep.jobs.common import last_extract
from starkeep.specs import CUSTOMER, PRODUCT
from tests.conftest import data_dir


def python_kind(pairs):
    tests = {
        "case_only": lambda s: s.lower(),
        "trailing_space_only": lambda s: s.rstrip(" "),
        "unicode_form_only": lambda s: unicodedata.normalize("NFC", s),
    }
    for name, fn in tests.items():
        if all(old == new or (old is not None and new is not None and fn(old) == fn(new)) for old, new in pairs):
            return name
    return "other"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kinds_match_a_python_classification(spark, scale):
    source = data_dir(scale)
    got = {(r["dimension"], r["extract_no"], r["change_kind"]): r["members"]
           for r in dimensions.name_change_kinds(spark, source).collect()}
    want = Counter()
    for spec in (CUSTOMER, PRODUCT):
        for k in range(1, last_extract(spark, source) + 1):
            for r in _changes(spark, source, spec, k).filter("change_class = 'changed'").collect():
                want[(spec.name, k, python_kind([(r[f"old_{c}"], r[c]) for c in spec.tracked]))] += 1
    assert got == dict(want)
    assert any(kind != "other" for (_, _, kind) in got)
