"""Synthetic test pages that render the same article in common web layouts."""

from tests.llm.corpus import random_text

ONE, TWO, THREE, OTHER = (random_text(seed, 45) + "." for seed in range(4))
ARTICLE = f"The title {ONE} {TWO} {THREE}"

_TITLE = "<h1>The title</h1>"
_START = f"<p>{ONE}</p>"
_REST = f"<p>{TWO}</p><p>{THREE}</p>"
_NOISE = f"<p>{OTHER}</p>"
_BODY = _START + _REST
_STORY = _TITLE + _BODY
_LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Mail</a></ul>'

LAYOUTS = {
    "blog theme": (
        f'<div id="content" class="site-content"><main><article class="post hentry">'
        f'<header class="entry-header">{_TITLE}</header><div class="entry-content">{_BODY}</div>'
        f'<footer>Posted in <a href="/">x</a></footer></article><ol id="comments"><li>{_NOISE}</ol>'
        f'</main><div class="widget-area">{_NOISE}</div></div>'
    ),
    "line breaks for paragraphs": (
        f"<div>{_LINKS}</div><div>{_TITLE}{ONE}<br><br>{TWO}<br><br>{THREE}</div>"
        "<div>Copyright 2020 Us. All rights reserved.</div>"
    ),
    "comments known by their heading": (
        f"<article>{_STORY}<section><h2>Comments</h2>{f'<div><b>Kim</b>{_NOISE}</div>' * 2}"
    ),
    "comments as inner articles": (
        f"<article>{_STORY}<section>{f'<article><footer>Kim</footer>{_NOISE}</article>' * 2}"
    ),
    "comments longer than the story": (
        f'<div class="s">{_STORY}</div><div class="t"><h3>9 comments</h3>{_NOISE * 9}</div>'
    ),
    "story split by an advert": (
        f'<nav>{_LINKS}</nav><div class="x"><div class="y">{_TITLE}{_START}</div>'
        f'<div class="ad">{OTHER}</div><div class="y">{_REST}</div></div><footer>{OTHER}</footer>'
    ),
    "title above the columns": (
        f'<div>{_LINKS}</div><div class="hero">{_TITLE}</div><div class="row">'
        f'<div class="col-8">{_BODY}</div><div class="col-4"><h3>About</h3>{_NOISE}{_LINKS}</div>'
    ),
    "site name as the first heading": (
        f"<div><h1>My site</h1>{_LINKS}</div><div><h2>The title</h2>{_BODY}</div><div>&copy; Us"
    ),
    "accessibility attributes": (
        f'<main>{_TITLE}{_START}<div role="dialog">{_NOISE}</div><div aria-hidden="true">{OTHER}'
        f'</div><div aria-label="Advertisement">{_NOISE}</div>{_REST}</main>'
    ),
    "wrappers named after the sidebar": (
        f'<div class="sidebar-right"><div class="content-sidebar-wrap"><div class="content">'
        f'{_STORY}</div><aside>{_NOISE * 2}</aside></div></div><div id="comments">{_NOISE * 6}'
    ),
    "a form around the page": (
        f'<form><nav>{_LINKS}</nav><div>{_STORY}</div></form><div id="comments">{_NOISE * 6}'
    ),
    "flags on the article": (
        f'<article class="comments-open share-enabled">{_STORY}</article><aside>{_NOISE * 2}'
    ),
    "further reading in the article": f"<article>{_STORY}<div><h3>Read next</h3>{_LINKS}</div>",
    "byline, biography and tags": (
        f'<article>{_TITLE}<div class="post-meta">By Kim, 3 May</div>{_BODY}'
        f'<div class="author-bio">{_NOISE}</div><div class="tags">Tags: <a href="/">one</a></div>'
    ),
    "names that run together": (
        f'<div class="post">{_STORY}<div class="commentlist">{_NOISE}</div>'
        f'<div class="adbox">{OTHER}</div><div id="sitefooter">{OTHER}</div></div>'
    ),
    "text that is not shown": (
        f'<article>{_TITLE}<p>{ONE}<span style="display:none"><span>a</span> {OTHER}</span></p>'
        f"<video>Your browser cannot play this.</video>{_REST}</article>"
    ),
}
