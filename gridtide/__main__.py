"""Entry point for ``python -m gridtide``."""

from gridtide.cli import main

main()
