"""Per-block feature extraction for the main-text classifier.

The word counts and link densities of a block and its two neighbours (Kohlschütter et al., "Boilerplate
detection using shallow text features", 2010) cannot distinguish user comments from article paragraphs,
so additional structural features describe the block's position in the DOM.
"""

from __future__ import annotations

import re
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

from cellstrata.llm.html_blocks import PROSE_TAGS, Block, Element, Page

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form gdpr legal "
    "login menu meta modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar "
    "widget".split()
)
# Keywords that indicate boilerplate even as substrings, as in "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|navbar|newsletter|sidebar|sponsor"
)
# Classes that describe an element's topic or properties rather than its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_STORY_WORDS = _ARTICLE_WORDS | {"content", "main"}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROOT_TAGS = frozenset(["", "html", "head", "body"])

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_EMPTY_BLOCK = Block("", 0, 0.0, 0)
# Word count cap. Higher counts add no signal, and the tree would overfit to the longest training block.
_FULL_PARAGRAPH_WORDS = 50
# Text with fewer words than this is more likely a date or a credit than article content.
_PASSAGE_WORDS = 20


class BlockFeatures(NamedTuple):
    """Features of one block. The story is the most likely article container; unstructured pages have none."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_prose: bool
    is_headline: bool
    in_furniture: bool
    in_header: bool
    in_story: bool
    has_story: bool


def extract_block_features(page: Page) -> list[BlockFeatures]:
    outline = _PageOutline(page)
    padded = [_EMPTY_BLOCK, *page.blocks, _EMPTY_BLOCK]
    has_story = (
        not all(outline.in_story[block.element] for block in page.blocks)
        or outline.story_is_marked
    )
    return [
        BlockFeatures(
            *_get_shallow_features(block),
            *_get_shallow_features(previous_block),
            *_get_shallow_features(next_block),
            is_prose=outline.tag_of(block) in PROSE_TAGS,
            is_headline=block is outline.headline,
            in_furniture=outline.in_furniture[block.element],
            in_header=outline.in_header[block.element],
            in_story=has_story and outline.in_story[block.element],
            has_story=has_story,
        )
        for previous_block, block, next_block in zip(
            padded, page.blocks, padded[2:], strict=False
        )
    ]


class _PageOutline:
    """Assigns elements to page regions: boilerplate (``in_furniture``), header and story."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self._names = [_names(element) for element in page.elements]
        self._plain_words = [
            block.words * (1 - block.link_density) for block in page.blocks
        ]
        self._headlines = self._totals(
            [self.tag_of(block) == "h1" for block in page.blocks]
        )
        word_counts = self._totals(self._plain_words)
        elements = page.elements
        main_ancestors = self._around("main")
        article_ancestors = self._around("article")

        def matches_region(element: Element, keywords: frozenset[str]) -> bool:
            """Match keywords, ignoring wrappers (a form, ``sidebar-layout``) around the article and most text."""
            if keywords.isdisjoint(self._names[index := element.index]):
                return False
            wraps_article = (
                self._headlines[index]
                or index in main_ancestors
                or element.tag == "form"
                and index in article_ancestors
            )
            return not (
                wraps_article
                and word_counts[index] > word_counts[0] / 2
                and element.tag != "header"
            )

        is_boilerplate = [
            el.tag in _BOILERPLATE_TAGS or matches_region(el, _BOILERPLATE_WORDS)
            for el in elements
        ]
        self.in_furniture = self._spread(is_boilerplate)
        self.in_header = self._spread(
            [matches_region(el, _HEADER_WORDS) for el in elements]
        )
        if comments := self._find_responses():
            self.in_furniture = self._spread(
                [self.in_furniture[el.index] or el in comments for el in elements]
            )
        body_word_counts = self._body_words()
        story = self._find_story(body_word_counts)
        story_parts = {story, *self._find_continuations(story, body_word_counts)}
        self.story_is_marked = not _STORY_WORDS.isdisjoint(self._names[story.index])
        self.in_story = self._spread([el in story_parts for el in elements])
        self.headline = self._find_headline(story)

    def tag_of(self, block: Block) -> str:
        return self._page.elements[self._page.elements[block.element].holder].tag

    def _body_words(self) -> list[float]:
        """Return each element's word count, excluding links, boilerplate, headers and ``h1`` headings."""
        body_mask = [
            not (
                self.in_furniture[block.element]
                or self.in_header[block.element]
                or self.tag_of(block) == "h1"
            )
            for block in self._page.blocks
        ]
        return self._totals(
            [
                count * is_body
                for count, is_body in zip(self._plain_words, body_mask, strict=True)
            ]
        )

    def _find_responses(self) -> set[Element]:
        """Find user comments, marked up as articles without a headline inside an article with its own text."""
        elements = self._page.elements
        if sum(el.tag == "article" for el in elements) < 2:
            return set()
        nearest_article = [0] * len(elements)
        for element in elements:
            nearest_article[element.index] = (
                element.index
                if element.tag == "article"
                else nearest_article[element.parent]
            )
        nested = [
            el for el in elements if el.tag == "article" and nearest_article[el.parent]
        ]
        word_counts = self._body_words()
        own_counts = word_counts.copy()
        for article in nested:
            own_counts[nearest_article[article.parent]] -= word_counts[article.index]
        return {
            el
            for el in nested
            if own_counts[nearest_article[el.parent]] >= _PASSAGE_WORDS
            and not self._headlines[el.index]
        }

    def _find_continuations(
        self, story: Element, word_counts: list[float]
    ) -> list[Element]:
        """Find siblings that share an article keyword with the story and have enough text to continue it.

        Siblings with their own headline or a linked heading are teasers and are excluded.
        """
        keywords = (
            _ARTICLE_WORDS.intersection(self._names[story.index])
            if story.tag != "article"
            else frozenset()
        )
        siblings = (
            el
            for el in self._page.elements
            if el.parent == story.parent and el is not story
        )
        candidates = [
            el
            for el in siblings
            if word_counts[el.index] >= _PASSAGE_WORDS
            and keywords & {*self._names[el.index]}
        ]
        if not candidates:
            return []
        linked_headings = self._totals(
            [
                self.tag_of(block) in _HEADING_TAGS and block.link_density == 1
                for block in self._page.blocks
            ]
        )
        return [
            el
            for el in candidates
            if not linked_headings[el.index] and not self._headlines[el.index]
        ]

    def _find_story(self, word_counts: list[float]) -> Element:
        """Return the innermost candidate with a headline and enough text, or else the one with the most text.

        Candidates are ``article`` elements, falling back to containers with a story keyword, then to all containers.
        """
        elements = self._page.elements
        containers = [
            el
            for el in elements
            if word_counts[el.index]
            and el.holder == el.index
            and el.tag not in PROSE_TAGS
        ]
        articles = [
            el
            for el in elements
            if el.tag == "article" and not self.in_furniture[el.index]
        ]
        marked = articles or [
            el
            for el in containers
            if not _STORY_WORDS.isdisjoint(self._names[el.index])
        ]
        candidates = marked or containers or elements[:1]
        max_words = max(word_counts[el.index] for el in candidates)
        with_headline = [
            el
            for el in candidates
            if self._headlines[el.index] and word_counts[el.index] >= max_words / 10
        ]
        if with_headline and with_headline[-1].tag not in _ROOT_TAGS:
            return with_headline[-1]
        return [
            el
            for el in candidates
            if word_counts[el.index] >= max_words * (1 if marked else 0.6)
        ][-1]

    def _find_headline(self, story: Element) -> Block | None:
        """Return the story's ``h1`` followed by the longest block, or else the last non-header ``h1`` before it."""
        headings = [
            (block, next_words)
            for block, next_words in zip(
                self._page.blocks, [*self._plain_words[1:], 0], strict=False
            )
            if self.tag_of(block) == "h1" and not self.in_furniture[block.element]
        ]
        if story_headings := [
            heading for heading in headings if self.in_story[heading[0].element]
        ]:
            return max(story_headings, key=itemgetter(1))[0]
        preceding = [
            block
            for block, _ in headings
            if block.element < story.index and not self.in_header[block.element]
        ]
        return preceding[-1] if preceding else None

    def _around(self, tag: str) -> set[int]:
        """Return the indexes of all ancestors of elements with the given tag."""
        ancestors: set[int] = set()
        for element in reversed(self._page.elements):
            if element.tag == tag or element.index in ancestors:
                ancestors.add(element.parent)
        return ancestors

    def _totals(self, block_values: list[float]) -> list[float]:
        """Sum the block values over each element's subtree."""
        totals = [0.0] * len(self._page.elements)
        for block, value in zip(self._page.blocks, block_values, strict=True):
            totals[block.element] += value
        for element in self._page.elements[:0:-1]:
            totals[element.parent] += totals[element.index]
        return totals

    def _spread(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to its descendants, in place."""
        for element in self._page.elements:
            flags[element.index] = flags[element.index] or flags[element.parent]
        return flags


def _get_shallow_features(block: Block) -> tuple[int, float]:
    return min(block.words, _FULL_PARAGRAPH_WORDS), block.link_density


def _names(element: Element) -> list[str]:
    """Return the element's tag and the attribute tokens that describe its role."""
    if element.tag in _ROOT_TAGS or not element.attributes:
        return [element.tag]
    attribute_tokens = [
        _tokenize_attribute(element.attributes.get(name, ""))
        for name in ("id", "class", "role", "itemprop")
    ]
    # A heading's id is usually a slug of its text, as in "related-work".
    is_anchor = element.tag in _HEADING_TAGS and not _BOILERPLATE_WORDS.issuperset(
        attribute_tokens[0]
    )
    return [
        element.tag,
        *chain.from_iterable(attribute_tokens[1:] if is_anchor else attribute_tokens),
    ]


def _tokenize_attribute(value: str) -> list[str]:
    if not value:
        return []
    value = _QUALIFIER_PATTERN.sub("", value)
    return [
        *map(str.lower, _NAME_TOKEN_PATTERN.findall(value)),
        *_BOILERPLATE_STEM_PATTERN.findall(value.lower()),
    ]
