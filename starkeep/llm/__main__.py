"""Entry point for `python -m starkeep.llm` and for spark-submit."""

from starkeep.llm.cli import main

main()
