import sys

from voyagelog.cli import main

sys.exit(main())
