"""Labelled web pages to learn from, made from common page layouts.

Their texts are invented. An element with ``data-main="1"`` holds main text, one
with ``data-main="0"`` does not; elements without it are as their parent is.
"""

from __future__ import annotations

import random

#: Ways to mark up the main text: opening tag, then the closing one.
ARTICLES = [
    ("<article {}>", "</article>"), ('<article class="post entry" {}>', "</article>"), ("<main {}>", "</main>"),
    ('<div id="content" {}>', "</div>"), ('<div class="article-body" {}>', "</div>"), ('<div class="post-content entry-content" {}>', "</div>"),
    ('<section class="story text" {}>', "</section>"), ('<div role="main" {}>', "</div>"), ('<div itemprop="articleBody" {}>', "</div>"),
]

#: Names that sites give to other parts, by the tags they use for them.
OTHERS = {
    "nav ul div": "nav menu navbar navigation breadcrumb breadcrumbs topbar tabs pagination pager toc links skip",
    "header div": "header masthead banner branding logo top site-header page-header",
    "footer div": "footer site-footer bottom copyright legal colophon credits page-footer",
    "aside div section": "sidebar side widget related recommended popular trending tags share social promo teaser more-stories author-bio rail",
    "div p section": "notice cookie consent alert message warning popup modal overlay newsletter subscribe paywall gdpr disclaimer announcement hint",
    "div aside ins": "ad ads advert advertisement adsense sponsored sponsor banner-ad commercial promotion",
    "form div": "form search login signup contact subscribe-form comment-form search-box poll",
    "section div ol": "comments comment reader-comments replies reply discussion responses disqus respond comment-list user-comments feedback",
}

_SYLLABLES = "ka lo mi ren tas vol ib sen dar ul pem oc fi nar".split()


def _sentence(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices(_SYLLABLES, k=rng.randrange(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice([".", ".", ".", "?", ""])


def _text(rng: random.Random) -> str:
    words = _sentence(rng, rng.choice([1, 2, 5, 12, 30, 70]))
    return rng.choice(["{}", "{}", "{}", "<b>{}</b>", "<a href='/x'>{}</a>", "<em>{}</em>", "<span>{}</span>", "<b>{}<br>"]).format(words)


def _article(rng: random.Random) -> str:
    kinds = ["<p>{}</p>"] * 6 + [
        "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li><li>one</li></ul>", "<ol><li>{}</li></ol>", "<div>{}</div>", "<pre><code>{}</code></pre>",
        "<table><tr><th>a</th><td>{}</td></tr></table>", "<figure><img><figcaption>{}</figcaption></figure>", "<section><h2>b</h2><p>{}</p></section>", "<dl><dt>c</dt><dd>{}</dd></dl>", "<header><h1>{}</h1></header>",
    ]
    parts = [rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", ""]).format(_sentence(rng, 6))]
    for _ in range(rng.randrange(1, 9)):
        parts.append(rng.choice(kinds).format(_text(rng)))
        if rng.random() < 0.15:
            parts.append(_other(rng))
    return "".join(parts)


def _other(rng: random.Random, kind: str | None = None) -> str:
    kind = kind or rng.choice(list(OTHERS))
    tag, name = rng.choice(kind.split()), rng.choice(OTHERS[kind].split())
    mark = rng.choice([f' class="{name}"', f' class="{name}"', f' id="{name}"', f' class="box {name}"', "" if tag in ("nav", "header", "footer", "aside", "form") else f' class="{name}"'])
    inner = rng.choice([
        "{}", "{}", "<p>{}</p>", "<p>{}</p><p>two</p>", "<ul><li><a href='/'>{}</a></li><li><a href='/'>b</a></li></ul>", "<h3>{}</h3><p>c</p>", "<div><p>{}</p></div>",
        "<label>{}</label><input><button>go</button>", "<span>{}</span>", "<article class='comment'><p>{}</p></article>" if "comment" in kind or "ol" in kind else "<p>{}</p>",
    ])
    return f'<{tag}{mark} data-main="0">{inner.format(_text(rng))}</{tag}>'


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    """``n`` pages, the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        start, end = rng.choice(ARTICLES)
        main = start.format('data-main="1"') + _article(rng) + end
        before = "".join(_other(rng) for _ in range(rng.randrange(0, 4)))
        after = "".join(_other(rng) for _ in range(rng.randrange(0, 4))) + rng.choice([_other(rng, "footer div"), "<footer data-main='0'>&copy; x</footer>", ""])
        body = rng.choice(["{}{}{}", "<div class='container'>{}{}{}</div>", "<div id='page'>{}<div class='row'>{}</div>{}</div>"]).format(before, main, after)
        pages.append(f"<!DOCTYPE html><html data-main='0'><head><title>{_sentence(rng, 5)}</title><style>p{{}}</style></head><body>{body}</body></html>")
    return pages
