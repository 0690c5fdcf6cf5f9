from yieldmill.cli import main

raise SystemExit(main())
