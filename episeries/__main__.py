from episeries.cli import main

main()
