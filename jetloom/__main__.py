from jetloom.cli import main

raise SystemExit(main())
