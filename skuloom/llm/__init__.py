"""Operators that turn raw documents, pages and chat logs into training data for language models."""

from skuloom.functions.workers import register_module_by_value

register_module_by_value(__name__)
