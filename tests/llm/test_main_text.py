"""Main text of pages. All pages are made up."""

import itertools
import random

import pytest

from skylag.llm import main_text

FIRST = "One long enough sentence stands here for all to read."
LAST = "Another long enough sentence ends the page, as it should."


def page(inside):
    return (f"<html><body><nav><a href=a>Home</a></nav><article><h1>Title</h1><p>{FIRST}</p>{inside}<p>{LAST}</p></article>"
            "<footer>2020 by us.</footer></body></html>")


@pytest.mark.parametrize("inside, text", [
    ('<h2 id="social-impact">Social impact</h2>', ["Social impact"]),
    ('<section id="related-work"><h2>Related work</h2><p>Others did it too.</p></section>', ["Related work", "Others did it too."]),
    ('<table class="form-data"><tr><td>Height</td><td>12 cm</td></tr></table>', ["Height", "12 cm"]),
    ('<div class="share-buttons"><a href="x">Share</a></div>', []),
    ('<div id="sidebar left"><p>A sentence that is not part of it.</p></div>', []),
    ("<aside>Not this one.</aside><form>Your name</form>", []),
    ('<div class="comments"><p>First! A comment by a reader of this page.</p></div>', []),
])
def test_names_are_weak_evidence(inside, text):
    assert main_text.main_text(page(inside)).split("\n") == ["Title", FIRST, *text, LAST]


def test_plain_page_keeps_its_text():
    html = "<html><body><h1>My dog</h1><p>He is old.</p><p>He eats:</p><ul><li>meat</li><li>fish</li></ul></body></html>"
    assert main_text.main_text(html) == "My dog\nHe is old.\nHe eats:\nmeat\nfish"


def test_ties_decide_between_neighbours(monkeypatch):
    linked = "See <a href=x>the whole list of the names</a> here."
    html = f"<body><p>{FIRST}</p><p>{linked}</p><p>{LAST}</p></body>"
    assert main_text.main_text(html).split("\n") == [FIRST, "See the whole list of the names here.", LAST]
    monkeypatch.setattr(main_text, "TIE", 0.0)
    monkeypatch.setattr(main_text, "WEAK_TIE", 0.0)
    assert main_text.main_text(html).split("\n") == [FIRST, LAST]


def test_cut_equals_exhaustive_search():
    rng = random.Random(6)
    for _ in range(150):
        size = rng.randint(1, 8)
        opinions = [rng.uniform(-3, 3) for _ in range(size)]
        ties = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(size), 2) if rng.random() < 0.5]

        def cost(sides):
            return (sum(abs(x) for x, inside in zip(opinions, sides) if (x > 0) != inside)
                    + sum(weight for a, b, weight in ties if sides[a] != sides[b]))

        found = main_text.content_side(opinions, ties)
        assert cost(found) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=size))))
