"""Entry point for ``python -m facetloom`` and spark-submit."""

from facetloom.cli import main

if __name__ == "__main__":
    main()
