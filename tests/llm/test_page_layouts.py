import time

import pytest
from page_layouts import LAYOUTS

from shopsight.llm import page_text
from shopsight.llm.page_examples import labelled_pages


@pytest.fixture(scope="module")
def model():
    return page_text.train(labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_in_unseen_layouts(model, layout):
    page, article = LAYOUTS[layout]
    assert model.texts([page]) == [article]


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a href="x', "<!-- ", "<", "<p>", "<script>", "</p ", "<a b='>\""])
def test_broken_markup_takes_linear_time(model, part):
    start = time.time()
    model.texts([f"<p>text</p>{part * 60_000}"])
    assert time.time() - start < 20
