from ordermill.cli import main

main()
