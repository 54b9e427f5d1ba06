"""Entry point for `python -m starkeep` and for spark-submit."""

from starkeep.cli import main

main()
