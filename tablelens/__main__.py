"""Entry point for ``python -m tablelens`` and for spark-submit."""

from tablelens.cli import main

if __name__ == "__main__":
    main()
