"""Bootstrap training data for an unannotated corpus by inserting synthetic PII into document excerpts."""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.llm import columns, training
from filingmill.llm.mentions import WORD_CLASSES
from filingmill.llm.pii import SPANS_SCHEMA
from filingmill.sources.frames import local_frame

EXCERPT_CHARACTERS = 800

# Templates for PII with context cues, repeat mentions without cues, and hard negatives that contain no PII.
NAME_TEMPLATES = (
    "{Title} {surname} will attend.",
    "We spoke with {Title} {full_name} on Monday.",
    "{Greeting} {full_name},\n",
    "{Greeting} {Title} {surname},\n",
    "{Role}: {full_name}\n",
    "My name is {full_name}.",
    "Please contact {full_name} for details.",
    "The report was written by {full_name} last year.",
    "{full_name} {speech} that it was late.",
    "The prize went to {common_name} in the end.",
    "{common_name} and a friend came by.",
)
DETAIL_TEMPLATES = (
    "Send it to {address}, please.",
    "The family lives at {address}.",
    "{address}\n",
    "{Identifier}: {account}\n",
    "The {identifier} number {account} has expired.",
    "Her {identifier} is {account}. Quote {account} in any letter.",
)
REPEAT_MENTION_TEMPLATES = (
    "{surname} did not agree.",
    "Later, {surname} left early.",
    "Nobody had seen {surname} since.",
    "It was {surname}'s idea.",
    "The file is marked {shouted_surname} on the cover.",
)
HARD_NEGATIVE_TEMPLATES = (
    "{Thing} {Other} {Organisation} published the figures in {year}.",
    "It is sold by the {Thing} {Organisation}, Version {small}.{small}.",
    "We flew from {Thing} to {Other} in {year}.",
    "The {Thing} {Other} Festival drew {small} bands and {large} guests.",
    "Order {large} holds {small} parts of type {code}.",
    "The best one {link} {Thing} and not {Other}.",
    "It was stopped {link} {Other} for a week.",
    "The serial {link} {code} on the box.",
    "{Link} {Link} {Link} {Other} is only a headline.",
    "The choices are:\n{letter}. {Thing} comes first.\n",
    "We went with plan {letter}. {Other} was the next step.",
    "{Greeting} all, the {street} was closed.",
    "Take the {identifier} into the next room. {Role} and date are missing.",
)
PII_KIND_BY_FIELD = {"address": "address", "account": "account"} | dict.fromkeys(
    ("surname", "shouted_surname", "full_name", "common_name"), "name"
)


def generate_synthetic_annotations(
    docs: DataFrame, n_examples: int = 1_000, *, text_col: str = "text"
) -> DataFrame:
    """Generate annotated training examples for ``pii.fit_tagger``.

    Each example inserts synthetic sentences into an excerpt of a random document, which supplies background text
    typical of the corpus. Real names in the excerpts are not annotated, so reviewed examples train a better tagger.
    """
    texts = docs.select(columns.sanitize_utf8(text_col).alias("text"))
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(1))
    )
    excerpts_df = texts.select(
        F.substring("text", start, EXCERPT_CHARACTERS).alias("text")
    )
    excerpts = [
        row.text
        for row in training.bounded_sample(excerpts_df, ["text"], n_examples).collect()
    ] or [""]
    rng = Random(0)
    rows = [
        _generate_example(excerpts[i % len(excerpts)], rng) for i in range(n_examples)
    ]
    return local_frame(docs.sparkSession, rows, f"text string, spans {SPANS_SCHEMA}")


def _generate_example(excerpt: str, rng: Random) -> tuple[str, list[dict]]:
    # People and other entities share the repeat-mention templates, so only the first mention distinguishes them.
    templates = rng.sample(HARD_NEGATIVE_TEMPLATES, rng.randint(0, 2))
    templates += [
        repeat.replace("surname", "Thing")
        for repeat in rng.sample(REPEAT_MENTION_TEMPLATES, rng.randint(0, 3))
    ]
    if rng.random() < 0.7:
        templates += [
            rng.choice(NAME_TEMPLATES),
            *rng.sample(REPEAT_MENTION_TEMPLATES, rng.randint(0, 3)),
        ]
    if rng.random() < 0.5:
        templates.append(rng.choice(DETAIL_TEMPLATES))
    sentences = re.split(r"(?<=[.!?]\s)", excerpt + "\n")
    insert_positions = sorted(rng.choices(range(len(sentences) + 1), k=len(templates)))
    values = _generate_template_values(rng)
    text = ""
    spans = []
    cursor = 0
    for template, position in zip(templates, insert_positions):
        text = text + "".join(sentences[cursor:position])
        cursor = position
        for literal, field, _, _ in string.Formatter().parse(
            template if template.endswith("\n") else template + " "
        ):
            text += literal
            if field in PII_KIND_BY_FIELD:
                spans.append(
                    {
                        "kind": PII_KIND_BY_FIELD[field],
                        "start": len(text),
                        "end": len(text) + len(values[field]),
                    }
                )
            text += values.get(field, "")
    return text + "".join(sentences[cursor:]), spans


def _generate_template_values(rng: Random) -> dict[str, str]:
    """Generate template values for one synthetic person and the surrounding context words."""

    def random_proper_noun() -> str:
        syllables = (
            rng.choice("bdfghklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 5))
        )
        return ("".join(syllables) + rng.choice(["", "n", "r", "s"])).capitalize()

    def random_digits(n: int) -> str:
        return "".join(rng.choices(string.digits, k=n))

    words = {
        name: rng.choice(class_words.split())
        for name, class_words in WORD_CLASSES.items()
    }
    words |= {name.capitalize(): word.capitalize() for name, word in words.items()}
    surname = random_proper_noun()
    entity_name = random_proper_noun()
    letter = rng.choice(string.ascii_uppercase)
    house_number = rng.randint(1, 2_000)
    given_name = rng.choice(
        [words["Given_name"], random_proper_noun(), f"{words['Given_name']} {letter}."]
    )
    addresses = [
        f"{house_number} {random_proper_noun()} {words['Street']}",
        f"{house_number} {words['street_prefix']} {random_proper_noun()}",
        f"{words['Street_prefix']} {random_proper_noun()} {house_number}",
        f"{random_proper_noun()} {words['Street']} {house_number}",
    ]
    return words | {
        "Title": words["Title"]
        + ("." if len(words["Title"]) <= 4 and rng.random() < 0.6 else ""),
        "surname": surname,
        "shouted_surname": surname.upper(),
        "full_name": f"{given_name} {surname}",
        "common_name": f"{words['Given_name']} {surname}",
        "address": rng.choice(addresses),
        "account": rng.choice(
            [
                random_digits(9),
                letter + random_digits(8),
                f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
            ]
        ),
        "Thing": entity_name,
        "shouted_Thing": entity_name.upper(),
        "Other": random_proper_noun(),
        "letter": letter,
        "year": str(rng.randint(1900, 2030)),
        "small": str(rng.randint(1, 40)),
        "large": random_digits(rng.randint(4, 12)),
        "code": letter + random_digits(rng.randint(1, 16)),
    }
