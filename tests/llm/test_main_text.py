"""Main text of made-up pages, with and without declared articles."""

from __future__ import annotations

import pytest

from wayline.llm import main_text as M

SCHEMA = "page_id long, url string, html string, text string, host string, shard long"

MENU = "<div><a>Home</a><a>News</a></div><div>Write to the editors of this paper</div>"
END = "<div>All rights reserved by the owner of the site</div>"


def page(i: int, text: str, host: str = "a.example") -> tuple:
    return (i, f"https://{host}/{i}", f"<html><body>{MENU}<p>{text}</p>{END}</body></html>", "clash", "clash", 0)


def texts(spark, rows, **options) -> dict:
    found = M.main_text(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


@pytest.mark.parametrize("shard_bytes", [M.SHARD_BYTES, 200])
def test_repeated_runs_go_and_unique_ones_stay(spark, shard_bytes):
    """Also when each host is dealt over many arrays."""
    rows = [page(i, f"Story {i} tells what happened on day {i} &amp; after") for i in range(40)]
    rows += [page(100, "Alone on its host", "b.example")]
    found = texts(spark, rows, shard_bytes=shard_bytes)
    assert all(found[i] == f"Story {i} tells what happened on day {i} & after" for i in range(40))
    assert found[100] == "HomeNews Write to the editors of this paper Alone on its host All rights reserved by the owner of the site"


def test_copies_of_a_page_are_one_page(spark):
    rows = [page(i, "The same story twice") for i in (1, 2)] + [page(2, "The same story twice")]
    assert all("The same story twice" in text for text in texts(spark, rows).values())


def test_declared_text(spark):
    html = """<!DOCTYPE html><title>No</title><script>var a = "</p>";</script><header>Logo</header><nav><ul><li>Menu</ul></nav>
    <div class="cookie-notice">Cookies</div><article><header><h1>A  title</h1></header><p>One<b> line</b>,<br>next&nbsp;line
    <p>Fish &amp; chips &#8364;5<div class="ad">Buy</div><form><input value=x>Sign up</form><section id="comments"><p>First!</section>
    </article><aside>Side</aside><!-- hidden --><footer>&copy; Us"""
    same = [(i, "https://a.example/", html, None, None, None) for i in (1, 1, 2)]
    assert set(texts(spark, same).values()) == {"A title One line, next line Fish & chips €5"}


def test_odd_pages(spark):
    long = "<p>" + "<b>word " * 50_000
    rows = [(1, None, None, None, None, None), (2, "not a url", "", None, None, None), (None, "http://[", "plain text", None, None, None), (4, "", long, None, None, None), (5, "", "<p>a <", None, None, None)]
    found = texts(spark, rows)
    assert (found[1], found[2], found[None]) == ("", "", "plain text")
    assert found[4] == " ".join(["word"] * 50_000)
    assert texts(spark, []) == {}
