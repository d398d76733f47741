"""ChatML template: ``<|im_start|>role``, a newline, the text, ``<|im_end|>``, a newline.

The two delimiters are special tokens whose ids follow the vocabulary. Texts and roles are also
escaped, so that a turn cannot inject extra turns even in the rendered string.
"""

import re
from urllib.parse import quote, unquote

from skytally.llm.vocabulary import SPLIT_PATTERN, Ranks, build_encoder

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Insert a backslash after each ``<`` followed by zero or more backslashes and a ``|``."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one (role, text) pair per turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTemplate:
    """Encodes chat turns to token ids and decodes token ids to text."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self.start_id = max(ranks.values()) + 1
        self.end_id = self.start_id + 1
        self._encoder = build_encoder(
            ranks, pattern, {START: self.start_id, END: self.end_id}
        )

    def encode_turn(
        self, role: str, text: str, learn_end: bool
    ) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and loss mask.

        The mask covers assistant text, plus its end token if ``learn_end`` is set.
        """
        header = [
            self.start_id,
            *self._encoder.encode_ordinary(f"{quote(role, safe='')}\n"),
        ]
        body = self._encoder.encode_ordinary(escape(text))
        ids = [*header, *body, self.end_id, *self._encoder.encode_ordinary("\n")]
        num_loss_tokens = len(body) + learn_end if role == ASSISTANT else 0
        mask = [False] * len(header) + [True] * num_loss_tokens
        return ids, mask + [False] * (len(ids) - len(mask))

    def decode(self, ids: list[int]) -> str:
        """Decode the token ids of complete turns or texts, without unescaping."""
        return self._encoder.decode(ids)
