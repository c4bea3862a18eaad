"""Reusable DataFrame -> DataFrame operators. They work on static and streaming frames alike
unless a docstring says otherwise."""
