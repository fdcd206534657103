"""Entry point for ``python -m ridedesk`` and spark-submit."""

from ridedesk.cli import main

if __name__ == "__main__":
    main()
