"""Labelled training examples for the licence classifier. Label 0 is unknown, and family labels start at 1."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence

from tillhouse.llm.license_templates import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_MENTION_TEMPLATES,
    SPDX_TAG,
    TAG,
    LicenseFamily,
)

UNKNOWN = 0

_EXAMPLES_PER_FAMILY = 150


def _build_mentions(families: Sequence[LicenseFamily]) -> list[str]:
    """Build sentences that mention each licence without granting it."""
    return [
        mention.format(title)
        for family in families
        for title in family.titles
        for mention in LICENSE_MENTION_TEMPLATES
    ]


def build_base_examples(families: Sequence[LicenseFamily]) -> list[tuple[str, int]]:
    """Return every template and negative example with its label, without augmentation."""
    notices = [
        (template, label)
        for label, family in enumerate(families, 1)
        for template in family.templates
    ]
    return notices + [
        (text, UNKNOWN) for text in ("", *_build_mentions(families), *HARD_NEGATIVES)
    ]


def generate_augmented_examples(
    families: Sequence[LicenseFamily], background: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield notices augmented with background text and word dropout, then an equal number of negatives."""
    notice_words = sorted(
        {
            word
            for family in families
            for template in family.templates
            for word in template.split()
        }
    )

    def augment(text: str) -> str:
        words = text.split()
        retained_words = [
            word for word in words if len(words) < 15 or rng.random() > 0.1
        ]
        version = rng.choice(["", "", f"{rng.randint(1, 4)}.{rng.randint(0, 5)}"])
        return " ".join(
            [
                *rng.sample(background, min(len(background), rng.randrange(3))),
                *retained_words,
                version,
            ]
        )

    for label, family in enumerate(families, 1):
        template_groups = [
            group for group in (family.grants, family.tags, family.wording) if group
        ]
        for _ in range(_EXAMPLES_PER_FAMILY):
            yield augment(rng.choice(rng.choice(template_groups))), label
    negative_groups = [
        group for group in (_build_mentions(families), HARD_NEGATIVES) if group
    ]
    titles = [title for family in families for title in family.titles or [""]]
    for _ in range(len(families) * _EXAMPLES_PER_FAMILY // 5):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=8))
        unknown_title = random_word + rng.choice(
            ["", " License", " Public License", " License, Version"]
        )
        yield augment(
            rng.choice([*GRANT_TEMPLATES, TAG, SPDX_TAG]).format(unknown_title)
        ), UNKNOWN
        yield augment(
            " ".join(f"{random_word} the {title}" for title in rng.choices(titles, k=2))
        ), UNKNOWN
        yield augment(rng.choice(rng.choice(negative_groups))), UNKNOWN
        yield " ".join(rng.choices(notice_words, k=rng.randrange(1, 40))), UNKNOWN
        yield augment(""), UNKNOWN
