"""Generate synthetic training data for the entity model from templates, for corpora without annotations.

The model's only features are word shapes, cue words, usage and repetition, so names and prose can be random letters.
"""

from __future__ import annotations

import random
import re
import string

from demarc.llm.skip_chain import CUES, Span

# ``@`` marks the entity. A placeholder in braces expands to a cue or random word, capitalised if the placeholder is.
_INTRODUCTION_TEMPLATES = {
    "name": [
        "{Word} {word} {Title} @ {word}",
        "{Word} {Title}. @ {small}",
        "{Title}. @ {word}",
        "{Title} @, {word}",
        "{Word} {small} {Title}. @",
        "{Person} {Title}. @, {word}",
        "{Person} @,",
        "{Word} {person} {filler} @",
        "{Person}: @",
        "{Person},\n@",
        "@ {speech} {word}",
        "{Word} {word}, {speech} @",
    ],
    "identifier": [
        "{Record} @ {word}",
        "{Word} {record} @",
        "{Record}: @",
        "{Word} {record} #@",
        "{Record} {filler} @, {word}",
        "{Word} {record} {filler}. @",
    ],
}
_MENTION_TEMPLATES = [
    "@ {word}",
    "{Small} @ {word}",
    "{Word} {word} @ {word}",
    "{Word}, @",
    "{Word} (@)",
    "{Word} {filler} @",
]
_BACKGROUND_TEMPLATES = [
    "{Word} {word} {word}",
    "{Word}",
    "{Word} {word} {Word} {Word} {Word}, {word}",
    "{Word} {word} {number} {word} {filler} {Word}",
    "{Word} {code} {word} {filler} {code}",
    "{Word} {word} {filler}",
    "{Word} {word} {person}",
    "{Word} {word} {person}. {Small} {word}",
    "{Word} {person} ({Word}) {word}",
    "{Word} {word} {speech}",
    "{Small} {speech} {small} {word}",
    "{Person} {word} {Word}",
    "{Word} {record} {number} {word} {record}",
    "{Record} {Word} {number}.{number}",
    "{Title} {word} {Word}",
    "{Word} {number} {title}",
    "{Word} {small} {Word} {Title}",
    "{Word} {number} {Word} {Title}. {small} {Word}",
    "{letter} {word} {letter}",
    "{letter}. {Word} {word}",
    "{Word}!! {letter}!! {Word}!! | {Word} |",
]


def generate_annotated_examples(
    n_texts: int = 400, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts that introduce an entity once and mention it again without a cue, mixed with hard negatives."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_texts)]


def _random_word(rng: random.Random, min_length: int = 3, max_length: int = 9) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(min_length, max_length))
    )


def _random_identifier(rng: random.Random) -> str:
    digit_groups = [
        "".join(rng.choices(string.digits, k=rng.randint(2, 4)))
        for _ in range(rng.randint(3, 5))
    ]
    return rng.choice(["", "", "P", "AT"]) + rng.choice(["", "", " ", "-"]).join(
        digit_groups
    )


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "word": lambda: _random_word(rng),
        "small": lambda: _random_word(rng, 2, 4),
        "letter": lambda: rng.choice(string.ascii_uppercase),
        "number": lambda: str(rng.randrange(3000)),
        "code": lambda: _random_identifier(rng),
    }

    def expand_placeholder(match: re.Match) -> str:
        kind = match[1].lower()
        word = generators[kind]() if kind in generators else rng.choice(CUES[kind])
        return word if kind == match[1] else word.capitalize()

    return re.sub(r"\{(\w+)\}", expand_placeholder, template)


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    sentences = [
        (template, "", None) for template in rng.choices(_BACKGROUND_TEMPLATES, k=10)
    ]
    for kind in _INTRODUCTION_TEMPLATES:
        for is_entity in (True, False):
            first = _random_word(rng).capitalize()
            last = _random_word(rng).capitalize()
            name = rng.choice(
                [last, f"{first} {last}", f"{first} {last}", f"{first[0]}. {last}"]
            )
            value, label = name if kind == "name" else _random_identifier(rng), (
                kind if is_entity else None
            )
            sentences.append(
                (
                    rng.choice(
                        _INTRODUCTION_TEMPLATES[kind]
                        if is_entity
                        else _MENTION_TEMPLATES
                    ),
                    value,
                    label,
                )
            )
            variants = [
                value,
                *(
                    part
                    for part in (name.split() if kind == "name" else [value])
                    if len(part) > 2
                ),
            ]
            n_mentions = rng.choice([0, 0, 1, 4] if is_entity else [0, 1, 4, 8])
            sentences += [
                (rng.choice(_MENTION_TEMPLATES), rng.choice(variants), label)
                for _ in range(n_mentions)
            ]
            for variant in rng.choices(variants[1:], k=rng.choice([0, 0, 1, 2])):
                sentences.append(
                    (rng.choice(_MENTION_TEMPLATES), variant.lower(), label)
                )
    # A name that follows a title may include particles, or be a common word that appears in lowercase elsewhere.
    common_word = _random_word(rng)
    particles = " ".join(_random_word(rng, 2, 3) for _ in range(rng.randint(1, 2)))
    titled_name = rng.choice(
        [common_word.capitalize(), f"{particles} {_random_word(rng).capitalize()}"]
    )
    sentences.append(
        (
            rng.choice(
                [
                    template
                    for template in _INTRODUCTION_TEMPLATES["name"]
                    if "Title" in template
                ]
            ),
            titled_name,
            "name",
        )
    )
    sentences.append(("{Word} @", " ".join([common_word] * 6), None))
    if titled_name.lower() != common_word:
        untitled_templates = [
            template
            for template in _INTRODUCTION_TEMPLATES["name"] + _MENTION_TEMPLATES
            if "Title" not in template
        ]
        sentences.append(
            (rng.choice(untitled_templates), common_word.capitalize(), None)
        )
    sentences.append(
        (
            "@",
            " ".join([_random_word(rng).capitalize()] * rng.choice([1, 1, 1, 12])),
            None,
        )
    )
    rng.shuffle(sentences)

    text, spans = "", []
    for template, value, label in sentences:
        prefix, _, suffix = template.partition("@")
        text += _fill_template(rng, prefix)
        if label:
            spans.append((label, len(text), len(text) + len(value)))
        text += (
            value
            + _fill_template(rng, suffix)
            + rng.choice([". ", ". ", ".\n", "\n", "? "])
        )
    return text, spans
