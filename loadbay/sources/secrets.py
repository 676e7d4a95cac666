"""Credential lookup. Specs reference secrets by name, and the caller supplies the values."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from loadbay.errors import LoadError, SecretError
from loadbay.sources.settings import Source, require_settings

SecretProvider = Callable[[str], Mapping[str, str]]


def from_environment(name: str) -> Mapping[str, str]:
    """Parse the environment variable `name` as a JSON object."""
    return json.loads(os.environ[name])


class Secrets:
    """Resolves a source's `secret_name` using the function registered for its `secret_provider`.

    The `env` provider is always available. Fetched values are tracked so they can be redacted from errors.
    """

    def __init__(self, **providers: SecretProvider) -> None:
        self._providers = {"env": from_environment, **providers}
        self._handed_out: set[str] = set()

    def fetch(self, source: Source, *fields: str) -> list[str]:
        """Return the values of `fields` from the source's secret."""
        require_settings(source, "secret_provider", "secret_name")
        provider = source["secret_provider"]
        name = source["secret_name"]
        if provider not in self._providers:
            raise SecretError(f"there is no secret provider {provider}")
        try:
            secret = self._providers[provider](name)
            values = [str(secret[field]) for field in fields]
        except Exception as error:
            raise SecretError(
                f"secret {name} gave no {' and '.join(fields)}: {type(error).__name__}"
            ) from None
        self._handed_out |= set(filter(None, values))
        return values

    @contextmanager
    def kept_out_of_errors(self) -> Iterator[None]:
        """Redact secrets from any `LoadError` raised in the block and suppress its cause, which could leak them."""
        try:
            yield
        except LoadError as error:
            if not self._handed_out:
                raise
            message = str(error)
            for value in sorted(self._handed_out, key=len, reverse=True):
                message = message.replace(value, "***")
            raise type(error)(message) from None
