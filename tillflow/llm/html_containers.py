"""Score a page's containers, build selector paths that are reusable across pages, and extract container text."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter

from tillflow.llm.html_tree import (
    CONTAINER_TAGS,
    CONTENT,
    CONTENT_WORDS,
    FURNITURE,
    HEADING_TAGS,
    SUSPECT,
    Element,
    Page,
)

# Fraction of a container's prose score propagated to its parent, so the innermost container of the article ranks first.
SCORE_PROPAGATION_FACTOR = 0.5
# Score multipliers for a content-like name, for prose alongside the headline, and for each enclosing SUSPECT element.
CONTENT_BONUS = 2.0
HEADLINE_BONUS = 2.0
SUSPECT_PENALTY = 0.1
# An element with multiple links is treated as a menu if they make up at least this fraction of its text.
MENU_LINK_DENSITY = 0.7
# A SUSPECT element can still be the article if it has a headline and at least this many other characters.
MIN_ARTICLE_LENGTH = 200

_HEADLINE_SELECTOR = ":has(h1)"
_NUMBER = re.compile(r"(?<=[-_])(?=[a-f]*\d)[0-9a-f]++\b|(?<!\d)\d{3,}+\b")
# Leading headings that mark their container as boilerplate, regardless of its classes or ID.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|responses|replies)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)


class ScoredPage:
    """A page whose containers are scored by prose length, i.e. text length excluding links and boilerplate."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._length, self._linked, self._headline, self._handed_on = (
            [0] * len(page.elements) for _ in range(4)
        )
        for element, text, link_length in page.blocks:
            self._length[element.number] += len(text)
            self._linked[element.number] += link_length
            if element.tag == "h1":
                self._headline[element.number] += len(text)
            elif (
                element.tag in HEADING_TAGS
                and _BOILERPLATE_HEADING.fullmatch(text)
                and _is_widget_heading(element)
            ):
                element.parent.role = FURNITURE
        _mark_comments(page)
        self._prose = [
            length - link_length
            for length, link_length in zip(self._length, self._linked)
        ]
        self._links = [element.links for element in page.elements]
        for element in reversed(page.elements):
            if element.children:
                self._add_children(element)
        self._scores = self._score_containers()

    def best_container(self) -> Element:
        """Return the highest-scoring container, or its enclosing ``<article>``. Ties are broken by document order."""
        best = ancestor = max(self._scores, key=self._scores.get)
        while ancestor.parent and ancestor.role < SUSPECT:
            if ancestor.tag == "article":
                return ancestor
            ancestor = ancestor.parent.block
        return best

    def path_of(self, element: Element) -> str:
        """Return the space-separated selectors (tag, classes, ID) from the body down to the element.

        Numbers in classes and IDs usually vary between pages, so they are masked unless they distinguish siblings.
        If the path matches multiple elements and this one contains a headline, ``:has(h1)`` is appended.
        """
        selectors, node = [], element
        while node.parent:
            selector, node = _build_selector(node), node.parent.block
            masked_siblings = {
                _mask_numbers(other)
                for other in set(map(_build_selector, node.children)) - {selector}
            }
            selectors.append(
                selector
                if _mask_numbers(selector) in masked_siblings
                else _mask_numbers(selector)
            )
        path = " ".join(reversed(selectors))
        return (
            path + _HEADLINE_SELECTOR
            if self._headline[element.number] and len(self._all_at(path)) > 1
            else path
        )

    def container_at(self, path: str) -> Element | None:
        """Return the highest-scoring element that matches ``path``, or None if there is no match."""

        def rank_key(element: Element) -> tuple[bool, float]:
            return path.endswith(_HEADLINE_SELECTOR) and self._headline[
                element.number
            ] > 0, self._scores.get(element, 0)

        return max(
            self._all_at(path.removesuffix(_HEADLINE_SELECTOR)),
            key=rank_key,
            default=None,
        )

    def main_text(self, paths: Sequence[str]) -> tuple[str, str | None]:
        """Return (text, path) for the first matching path, falling back to the best container's text and None."""
        for path in paths:
            if container := self.container_at(path):
                return self.text_of(container), path
        return self.text_of(self.best_container()), None

    def text_of(self, container: Element) -> str:
        """Return the container's text without boilerplate or menus, prepending the headline if it lies outside."""
        included = set(self._readable(container))
        if not any(element.tag == "h1" for element in included):
            included.update(self._opening(container))
        return "\n\n".join(
            text for element, text, _ in self._page.blocks if element in included
        )

    def _all_at(self, path: str) -> list[Element]:
        matches = [self._page.root]
        for selector in path.split(" "):
            matches = [
                child
                for parent in matches
                for child in parent.children
                if _matches_selector(child, selector)
            ]
        return matches

    def _opening(self, container: Element) -> list[Element]:
        """Return the last headline before the container and its lead text, searching up to two ancestor levels."""
        ancestor = container
        for _ in range(2):
            if ancestor.parent and ancestor.parent.block is not self._page.root:
                ancestor = ancestor.parent.block
        preceding = [
            element
            for element in self._readable(ancestor)
            if element.number < container.number
        ]
        headline = max(
            (element for element in preceding if element.tag == "h1"),
            key=attrgetter("number"),
            default=None,
        )
        siblings = (
            node
            for node in preceding
            if headline
            and node.parent is headline.parent
            and node.number >= headline.number
        )
        return [
            element
            for element in siblings
            if element.tag == "p" or element.tag in HEADING_TAGS
        ]

    def _readable(self, container: Element) -> Iterator[Element]:
        """Yield the container and its non-boilerplate descendants. Content headers contribute only their headline."""
        stack = [(container, False)]
        while stack:
            element, in_header = stack.pop()
            if not in_header or element.tag == "h1":
                yield element
            for child in element.children:
                if element.role == CONTENT and _is_header(child):
                    stack.append((child, True))
                elif not self._is_clutter(child):
                    stack.append((child, in_header))

    def _is_clutter(self, element: Element) -> bool:
        index = element.number
        is_link_dense = (
            self._links[index] > 1
            and self._linked[index] >= MENU_LINK_DENSITY * self._length[index]
        )
        return element.role >= SUSPECT or is_link_dense and element.tag != "p"

    def _add_children(self, element: Element) -> None:
        index = element.number
        selector_counts = Counter(
            _build_selector(child)
            for child in element.children
            if child.tag in CONTAINER_TAGS
        )
        for child in element.children:
            if not self._is_clutter(child):
                metrics = [self._length, self._linked, self._headline, self._links]
                if child.tag in CONTAINER_TAGS and not (
                    selector_counts[_build_selector(child)] > 1
                    and _is_article_fragment(child)
                ):
                    self._handed_on[index] += SCORE_PROPAGATION_FACTOR * (
                        self._prose[child.number] + self._handed_on[child.number]
                    )
                else:
                    metrics += [self._prose, self._handed_on]
                for totals in metrics:
                    totals[index] += totals[child.number]

    def _score_containers(self) -> dict[Element, float]:
        """Score each candidate container.

        Bonuses apply only to a container's own prose, so they never rank a wrapper above the container it wraps.
        """
        root = self._page.root
        scores = {root: self._prose[0] + self._handed_on[0]}
        weights = {root: 1.0}
        for index, element in enumerate(self._page.elements[1:], 1):
            if element.children or element.tag in CONTAINER_TAGS:
                penalty = {FURNITURE: 0, SUSPECT: SUSPECT_PENALTY}.get(element.role, 1)
                weights[element] = weights[element.parent.block] * penalty
                is_article_like = (
                    0
                    < self._headline[index]
                    <= self._length[index] - MIN_ARTICLE_LENGTH
                )
                if element.tag in CONTAINER_TAGS and (
                    element.role < SUSPECT or is_article_like
                ):
                    bonus = CONTENT_BONUS if element.role == CONTENT else 1
                    bonus *= HEADLINE_BONUS if self._headline[index] else 1
                    scores[element] = (
                        bonus * self._prose[index] + self._handed_on[index]
                    ) * weights[element]
        return scores


def _mark_comments(page: Page) -> None:
    """Mark reader comments as boilerplate.

    In standard HTML, a comment is an ``<article>`` nested in the main article, after its headline and some text.
    These are marked unless they have their own headline, as are containers holding only comments and headings.
    """
    nearest_article = {page.root: None}
    for element in page.elements[1:]:
        nearest_article[element] = (
            element
            if element.tag == "article"
            else nearest_article[element.parent.block]
        )
    titled_articles, first_paragraph_index = set(), {}
    for element, _, _ in page.blocks:
        if (article := nearest_article[element]) and element.tag == "h1":
            titled_articles.add(article)
        elif (
            article in titled_articles
            and element.tag == "p"
            and max(element.role, element.parent.role) < SUSPECT
        ):
            first_paragraph_index.setdefault(article, element.number)

    comment_containers = set()
    for candidate in set(nearest_article.values()) - titled_articles - {None}:
        if first_paragraph_index.get(
            nearest_article[candidate.parent.block], candidate.number
        ) < candidate.number and not _is_article_body(candidate):
            candidate.role = FURNITURE
            comment_containers.add(candidate.parent.block)
    for container in comment_containers - titled_articles:
        if all(
            child.role == FURNITURE or child.tag in HEADING_TAGS
            for child in container.children
        ):
            container.role = FURNITURE


def _is_article_body(element: Element) -> bool:
    return any(word in name.lower() for name in element.names for word in CONTENT_WORDS)


def _is_widget_heading(heading: Element) -> bool:
    """Check whether the heading is the first child of a container with nested containers or lists, not just text."""
    parent = heading.parent
    item_flags = (
        child.tag in CONTAINER_TAGS or child.tag in ("ol", "ul")
        for child in parent.children
    )
    return (
        parent.tag in CONTAINER_TAGS
        and parent.children[0] is heading
        and any(item_flags)
    )


def _build_selector(element: Element) -> str:
    return element.tag + "".join(element.names)


def _mask_numbers(selector: str) -> str:
    return _NUMBER.sub("*", selector)


def _matches_selector(element: Element, selector: str) -> bool:
    return selector.startswith(element.tag) and selector in (
        actual := _build_selector(element),
        _mask_numbers(actual),
    )


def _is_header(element: Element) -> bool:
    return element.role == SUSPECT and "header" in _build_selector(element).lower()


def _is_article_fragment(element: Element) -> bool:
    """Check whether a repeated container is part of one article, rather than a layout element or reader comment."""
    if not element.names and element.tag == "div":
        return not element.children
    return element.tag != "td" and not any(
        child.names or child.tag in CONTAINER_TAGS for child in element.children
    )
