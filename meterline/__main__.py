"""``python -m meterline``: see :mod:`meterline.cli`."""

from meterline.cli import main

raise SystemExit(main())
