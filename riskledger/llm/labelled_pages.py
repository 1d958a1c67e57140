"""Labelled web pages to train the extraction model on.

Pages are composed by rule from the layouts that sites use: where the article
stands, what surrounds it, what interrupts it, and how those parts are marked
up.  Each part knows whether it belongs to the main text.
"""

from __future__ import annotations

import random

#: Markup of containers that hold the article.
ARTICLE = ["article", "main", "div class=content", "div id=main-content", "div class=post-body", "div class=entry-content", "section class=story", "div class=article-text", "td class=text"]
#: Markup of parts that are not main text, by the kind of text they hold.
LINKS = ["nav", "header", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs", "aside", "div class=sidebar", "div class=widget", "div class=related", "div class=share social", "div class=tags", "div class=pagination", "div role=navigation", "div id=siteNav"]
SENTENCES = ["footer", "header", "aside", "div class=ad", "div class=ads advert", "div class=advertisement", "div class=sponsored promo", "div class=cookie notice", "div class=cookie-banner consent", "div role=alert class=notice", "div class=popup modal", "div class=newsletter subscribe", "div id=footer copyright", "div id=header masthead", "div role=banner", "div role=contentinfo", "div class=disclaimer", "ins class=adsbygoogle", "ins class=ad", "ins", "div class=adBanner"]
FORMS = ["form", "form class=search", "div class=login", "form class=subscribe newsletter"]
COMMENTS = ["section class=comments", "div id=comments", "div class=comment-list", "ol class=commentlist", "div class=reader-comments replies", "div class=discussion responses"]
#: Elements without a name that hold a site's name above the article, or its closing line below.
PLAIN = ["div", "p", "center", "table><tr><td", "div><span", "div><p"]
#: What closing lines and notices say.
CLOSING = ["&copy; {}", "© 2024 {}", "Copyright 2023 {}", "(c) 2021 {}", "© {} All rights reserved."]
NOTICES = ["We use cookies {}.", "{} cookies {}.", "Subscribe to {}.", "Our newsletter: {}", "Sponsored: {}", "Advertisement {}"]
NEUTRAL = ["div", "div class=wrapper", "div class=container", "div class=row", "section", "div id=page"]


def _words(rng: random.Random, low: int, high: int) -> str:
    letters = "etaoinshrdlucmfwypvbgk"
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _sentence(rng: random.Random, low: int, high: int) -> str:
    return _words(rng, low, high).capitalize() + rng.choice("...?!")


def _inside(markup: str, body: str) -> str:
    tag, _, attributes = markup.partition(" ")
    names = " ".join(f'{a.partition("=")[0]}="{a.partition("=")[2]}"' for a in _attributes(attributes))
    return f"<{tag}{' ' + names if names else ''}>{body}</{tag}>"


def _plain(rng: random.Random, body: str) -> str:
    tags = rng.choice(PLAIN).split("><")
    return "".join(f"<{t}>" for t in tags) + body + "".join(f"</{t}>" for t in reversed(tags))


def _attributes(text: str) -> list[str]:
    """Splits "class=a b id=c" before each name with a sign of equality."""
    found: list[str] = []
    for word in text.split():
        if "=" in word:
            found.append(word)
        else:
            found[-1] += " " + word
    return found


def labelled_page(rng: random.Random) -> tuple[str, set[str]]:
    """One page and the texts of its blocks that are main text."""
    wanted: set[str] = set()

    def block(tag: str, text: str, main: bool) -> str:
        if main:
            wanted.add(text)
        return f"<{tag}>{text}</{tag}>"

    def other() -> str:
        kind = rng.random()
        if kind < 0.4:
            items = "".join(f"<li><a href='/{i}'>{_words(rng, 1, 3)}</a></li>" for i in range(rng.randint(2, 8)))
            return _inside(rng.choice(LINKS), f"<ul>{items}</ul>" if rng.random() < 0.7 else items.replace("li>", "span>"))
        if kind < 0.75:
            text = _sentence(rng, 2, 25) if rng.random() < 0.6 else rng.choice([*CLOSING, *NOTICES, "{}"]).replace("{}", _words(rng, 1, 5))
            return _inside(rng.choice(SENTENCES), text if rng.random() < 0.6 else block("p", text, False))
        if kind < 0.85:
            return _inside(rng.choice(FORMS), f"<label>{_words(rng, 1, 3)}</label><input><button>{_words(rng, 1, 2)}</button>")
        said = "".join(block("p", _sentence(rng, 4, 60), False) for _ in range(rng.randint(1, 5)))
        return _inside(rng.choice(COMMENTS), (f"<h3>{_words(rng, 1, 3)}</h3>" if rng.random() < 0.5 else "") + said)

    parts = [block("h1", _words(rng, 2, 12), True)] if rng.random() < 0.8 else []
    if parts and rng.random() < 0.15:
        parts = [_inside("header", parts[0])]
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.65:
            parts.append(block("p", _sentence(rng, 1, 90), True))
        elif kind < 0.75:
            # Paragraphs without a full stop, and those that speak of rights or letters themselves.
            said = rng.choice(["{}", "{} ***", "{}:", "All rights reserved.", *CLOSING[1:4], *NOTICES])
            parts.append(block("p", said.replace("{}", _words(rng, 1, 20)), True))
        elif kind < 0.82:
            parts.append(block(rng.choice(["h2", "h3"]), _words(rng, 1, 6), True))
        elif kind < 0.88:
            parts.append("<ul>" + "".join(block("li", _words(rng, 2, 15), True) for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.9:
            parts.append(block(rng.choice(["blockquote", "pre", "figcaption"]), _sentence(rng, 3, 30), True))
        elif kind < 0.92:
            rows = ["".join(block("td", _words(rng, 1, 3), True) for _ in range(2)) for _ in range(rng.randint(1, 4))]
            parts.append("<table>" + "".join(f"<tr>{r}</tr>" for r in rows) + "</table>")
        else:
            parts.append(other())
    if rng.random() < 0.4:
        parts.insert(rng.randint(1, len(parts)), other())
    if rng.random() < 0.3:
        text = _sentence(rng, 2, 30)
        aside = _inside(rng.choice(["footer", "aside", "ins", "ins class=adsbygoogle"]), text if rng.random() < 0.5 else block("p", text, False))
        parts.insert(rng.randint(1, len(parts)), aside)
    body = "".join(parts)
    if rng.random() < 0.75:
        body = _inside(rng.choice(ARTICLE if rng.random() < 0.6 else ["article", "main"]), body)
    elif rng.random() < 0.6:
        body = f"<div>{body}</div>"
    if rng.random() < 0.3:
        body = _plain(rng, _words(rng, 1, 4)) + body if "<h1>" in body else body
        body += _plain(rng, rng.choice([*CLOSING, *CLOSING, "{}"]).replace("{}", _words(rng, 1, 5)))
    body = "".join(other() for _ in range(rng.randint(0, 4))) + body + "".join(other() for _ in range(rng.randint(0, 4)))
    for _ in range(rng.randint(0, 2)):
        body = _inside(rng.choice(NEUTRAL), body)
    return f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{body}</body></html>", wanted
