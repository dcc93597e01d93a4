import pytest

from formshift.functions.rule_syntax import called_columns, form_of, read_call, read_list, search_terms


@pytest.mark.parametrize("text, items, joiner", [
    ("A | B", ["A", "B"], "|"), ("A&B", ["A", "B"], "&"), ("1", ["1"], None), ("", [""], None), ("0 & NA", ["0", "NA"], "&"),
])
def test_lists(text, items, joiner):
    assert read_list(text) == (items, joiner)


def test_calls_tell_columns_from_literals():
    assert called_columns('paste(VISITMO, "/", VisitDay__b1 ,"/",VISITYR)', "paste") == ["visitmo", "visitday__b1", "visityr"]
    assert called_columns("use MAX(A, B) here", "MAX") == ["a", "b"]
    assert read_call("MAX(A, B", "MAX") is None
    assert read_call("A, B", "MAX") is None


def test_search_terms():
    assert search_terms('grep("Cuban or Cuba, W", HISPORX)') == ["cuban", "cuba, w"]
    assert search_terms("grep(HISPORX)") == []
    assert search_terms('grep("", X)') == []


@pytest.mark.parametrize("name, form", [
    ("visitday__b1", "b1"), ("visitmo_a5d2", "d2"), ("visitday", None), ("visit_day", None), ("x_d2", "d2"), ("x__e1", None),
])
def test_form_of(name, form):
    assert form_of(name) == form
