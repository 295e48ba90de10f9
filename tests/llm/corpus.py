"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

SYLLABLES = "ka lo mi ne su ta ri vo pe du sha que tion ßa ñi éo".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row document key page body kept score firsts lines n_tokens component_id text_hash node".split()


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, long text, duplicate texts, rows and ids, extreme ids and unusual Unicode."""
    passage = generate_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, generate_text(2, 200)),
        (6, generate_text(2, 200)),
        (7, generate_text(2, 200).replace(" ", "  ")),
        (8, generate_text(2, 200).upper()),
        (9, f"{generate_text(3, 40)}\n{passage}\n{generate_text(4, 40)}"),
        (10, f"{passage}\r\n\r\n{generate_text(5, 30)}\n{passage}"),
        (11, generate_text(6, 90)),
        (11, generate_text(6, 90)),
        (12, generate_text(7, 60)),
        (12, generate_text(8, 60)),
        (13, generate_text(6, 90) + " tail"),
        (None, generate_text(9, 50)),
        (None, generate_text(7, 60)),
        (None, None),
        (
            14,
            "naïve\u00a0ΟΔΟΣ İ e\u0301 漢字かな 🙂🙂 \x00 it's we'll <|endoftext|> 12½\u2028x "
            * 5,
        ),
        (15, "ab" * 4000 + "=" * 3000),
        (16, "b" + "ab" * 60 + " and " + "=" * 70),
        (17, generate_text(10, 160_000) + "\n" + passage),
        (-(2**63), generate_text(4, 40)),
        (2**63 - 1, generate_text(5, 30)),
    ]


def sha256_hex(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of ``content``."""
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending, nulls last."""
    return doc_id is None, doc_id or 0
