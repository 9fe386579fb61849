"""Entry point for ``python -m ledewire``."""

from ledewire.cli import main

main()
