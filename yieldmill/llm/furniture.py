"""Detect boilerplate HTML elements from their tag, classes, id and role."""

from __future__ import annotations

import re
from enum import IntEnum

from yieldmill.llm.page_tokens import remembered

# Tags, and keywords in classes, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that only describe the position or form of a boilerplate element.
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container entry form global icons inline inner "
    "item items left link links list main media page post posts primary reader right section signup site slot stories "
    "thread top unit user wrap wrapper".split()
)
# Classes like `has-sidebar` describe a layout or a topic rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\s(?:category|has|no|tag|with|without)[-_]\S*")


class BoilerplateMatch(IntEnum):
    """Boilerplate match strength: `site-footer` is definite (`FURNITURE`), `social-history` is partial (`SUSPECT`)."""

    PLAIN = 0
    SUSPECT = 1
    FURNITURE = 2


@remembered
def naming_of(label: str) -> BoilerplateMatch:
    tag, *names = _MODIFIER_CLASS_PATTERN.sub("", label).split()
    matches = [
        words
        for name in names
        if (words := set(re.findall(r"[^\W_]+", name))) & _BOILERPLATE_WORDS
    ]
    if tag in _BOILERPLATE_TAGS or any(
        words <= _BOILERPLATE_WORDS | _NEUTRAL_WORDS for words in matches
    ):
        return BoilerplateMatch.FURNITURE
    return BoilerplateMatch.SUSPECT if matches else BoilerplateMatch.PLAIN
