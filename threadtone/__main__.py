"""Entry point for ``python -m threadtone`` and ``spark-submit``."""

from threadtone.cli import main

if __name__ == "__main__":
    main()
