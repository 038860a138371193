"""Deterministic LLM stubs for running the model jobs without a paid service."""

import asyncio
import json
import re
from collections import Counter

from tallyhouse.operators.prompts import CompletionFn, ModelConfig
from tallyhouse.operators.reviews import Taxonomy

_WORD_PATTERN = re.compile(r"[^ \t\r\n]+")


def count_words(text: str) -> int:
    """Count tokens, treating each whitespace-separated word as one token."""
    return len(_WORD_PATTERN.findall(text))


async def repeat_last_words(system_prompt: str, prompt: str) -> str:
    return " ".join(_WORD_PATTERN.findall(prompt)[-5:])


async def label_by_keywords(system_prompt: str, prompt: str) -> str:
    """Label sentiment by the keywords "good" and "bad". "toaster" yields truncated JSON, as real models sometimes do."""
    text = prompt.lower()
    if "toaster" in text:
        return '{"classify": '
    sentiment = {(True, False): "positive", (False, True): "negative"}.get(
        ("good" in text, "bad" in text), "neutral"
    )
    tags = [
        {"attribute": aspect, "tonality": sentiment}
        for aspect in Taxonomy().aspects
        if aspect in text
    ]
    return json.dumps({"classify": sentiment, "attributes": tags})


def connect_to_busy_service() -> CompletionFn:
    """Return a stub that fails ``count_words(prompt) % 4`` times per asyncio task, then echoes the last words."""
    attempts = Counter()

    async def complete(system_prompt: str, prompt: str) -> str:
        attempts[task := asyncio.current_task()] += 1
        if attempts[task] <= count_words(prompt) % 4:
            raise ConnectionRefusedError
        return await repeat_last_words(system_prompt, prompt)

    return complete


BUSY_MODEL = ModelConfig("stand-in", connect_to_busy_service, count_words)
ECHO_MODEL = ModelConfig("stand-in", lambda: repeat_last_words, count_words)
KEYWORD_MODEL = ModelConfig("stand-in", lambda: label_by_keywords, count_words)
