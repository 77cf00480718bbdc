"""Regex rules for secret detection, and a prefilter for batches of texts."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Matches are leftmost and non-overlapping. The secret is captured by ``group`` and must have at
    least ``min_length`` characters. The reported span covers that group or, with ``whole_match``,
    the full match, including context such as a variable name. The pattern must behave the same in
    RE2 and Python's ``re`` in ASCII mode, so it cannot use lookarounds or backreferences.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of all rule fields, so that any change produces a new version."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each secret, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Secrets detected by their context or by a generic character pattern.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", group=1),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[\w.%+-]+:([\w.%+~!$*=-]{3,})@", group=1),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_candidate_rows(texts: pa.Array, rules: Sequence[SecretRule]) -> np.ndarray:
    """Return the indices of rows that match any rule pattern, in one linear pass over the batch."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_numpy()
