"""Main texts of pages with the wrappers, adverts and faults that real pages have."""

import time

import numpy as np
import pytest

from tallyhouse.llm import extraction

WEIGHTS = np.array([0.0, 4, -4, 0.5, -1, 0.5, -0.5])
PARAGRAPHS = [f"Paragraph {k} of a made-up article is long enough to be read as one, with a full stop." for k in range(4)]
ARTICLE = "<article>" + "".join(f"<p>{x}</p>" for x in PARAGRAPHS) + "</article>"
PAGE = "<html><body><nav><a href=x>Home</a><a href=y>About</a></nav>{}<footer>&copy; 2024 someone</footer></body></html>"


@pytest.mark.parametrize(
    "wrapper",
    ["<div>", '<div class="overflow-hidden">', '<div style="overflow:hidden">', '<div class="has-sidebar">', '<div class="content-with-sidebar">', "<form action=x>", '<div class="page no-header" data-hidden="x">', '<div hidden="false">', '<aside><main id="main-content">'],
)
def test_wrappers_leave_the_article(wrapper):
    closing = "".join(f"</{x.split()[0].strip('<>')}>" for x in reversed(wrapper.replace("><", ">|<").split("|")))
    assert extraction.main_text(PAGE.format(wrapper + ARTICLE + closing), WEIGHTS) == " ".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "extra",
    ['<div hidden><p>Some text, not shown to anyone at all.</p></div>', '<p style="color:red; display: none">Not shown.</p>', '<section id="comments"><article><p>I read this, and it is a long comment.</p></article></section>',
     '<div class="cookie-banner"><p>We use cookies, as every site does.</p></div>', '<div class="site-sidebar">Other stories</div>'],
)
def test_other_elements_stay_out(extra):
    assert extraction.main_text(PAGE.format(extra + ARTICLE + extra), WEIGHTS) == " ".join(PARAGRAPHS)


def test_short_paragraph_after_an_advert_stays():
    advert = '<div class="ad">Buy now</div>'
    body = f"<div><p>{PARAGRAPHS[0]}</p>{advert}<p>So</p>{advert}<p>{PARAGRAPHS[1]}</p></div>"
    assert extraction.main_text(PAGE.format(body), WEIGHTS) == f"{PARAGRAPHS[0]} So {PARAGRAPHS[1]}"


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '\"", "<!", "<", "<p>a<div class=ad>b", "<div>", "<p>Words of a text.</p>", '<a b="<a b=', "&", "<svg", "<!--"])
def test_long_broken_pages_take_seconds(part):
    began = time.process_time()
    extraction.main_text(part * (1_000_000 // len(part)), WEIGHTS)
    assert time.process_time() - began < 30
