"""Article text that looks like a menu, an advert or markup at first sight. All pages are made up."""

import pytest

from convlens.llm.main_text import main_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><p>one two three</p><svg/><p>four, five</p></article>", "one two three\nfour, five"),
        ("<article><p title='A hidden river'>alpha</p><p data-x='hidden'>beta</p><p data-id='ad-3'>gamma</p><p hidden>no</p></article>", "alpha\nbeta\ngamma"),
        ('<article><h2 id="social-history">Social</h2><p>a</p><section id="search-methods"><p>b</p></section></article>', "Social\na\nb"),
        ('<article><p>a</p><section id="comments"><p>no</p></section><div id="related-posts-2">no</div></article>', "a"),
        ("<article><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then <svg><path/></svg>so.</p></article>", "If x=2 then so."),
    ],
)
def test_article_text_is_kept(html, text):
    assert main_text(html) == text
