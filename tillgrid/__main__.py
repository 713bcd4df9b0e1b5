"""Entry point for ``python -m tillgrid`` and spark-submit."""

from tillgrid.cli import main

if __name__ == "__main__":
    main()
